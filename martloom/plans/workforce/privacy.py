"""Masked extracts, role-based views and PII audits for workforce data."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DateType, NumericType

from martloom.operators.masking import MASK, AccessLevel, get_column_tags, audit_tags
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.policy import access_of
from martloom.plans.workforce.staging import EMPLOYEES, PAY_EVENTS
from martloom.session import run_concurrently
from martloom.sources.scratch import releasing_scratch
from martloom.sources.store import Store

_MASKED_VALUE_PATTERN = f"(?s)^.?[*]{{{len(MASK)}}}$"


def write_extracts(
    hr: Workforce, model: str, roles: Iterable[str], root: str
) -> dict[AccessLevel, DataFrame]:
    """Publish one extract of a model per distinct access level in ``roles`` and return the stored extracts.

    Each level is written to its own directory under ``root``, so file permissions can restrict access.
    Unmasked scratch data written while building the model is deleted, so ``hr`` cannot be reused.
    """

    def write_extract(access: AccessLevel) -> DataFrame:
        return Store(hr.spark, f"{root}/{access.value}").save(
            model, masked_by_access[access]
        )

    with releasing_scratch(hr.spark):
        masked_by_access = {
            access: hr.model(model, access)
            for access in dict.fromkeys(map(access_of, roles))
        }
        return dict(
            zip(
                masked_by_access,
                run_concurrently(hr.spark, write_extract, masked_by_access),
            )
        )


def publish_tagged_tables(hr: Workforce, store: Store) -> None:
    """Publish the two raw tables that contain PII, along with their column tags."""
    version = store.current()
    run_concurrently(
        hr.spark,
        lambda table: version.replace(table, hr.model(table)),
        [EMPLOYEES, PAY_EVENTS],
    )
    version.publish()


def audit_stored_tags(store: Store) -> DataFrame:
    """List the PII tags on a store's published tables and the number of values each tag covers."""
    version = store.current()
    return audit_tags({table: version.read(table) for table in sorted(version.tables)})


def _build_exposure_metrics_sql(column: str, data_type: DataType) -> str:
    """Build SQL that counts a column's non-null, unmasked and partially masked values.

    Numeric and date columns cannot contain the mask string, so they are not searched for it.
    """
    string_expr = (
        "string(null)"
        if isinstance(data_type, NumericType | DateType)
        else f"string(`{column}`)"
    )
    has_mask = f"contains({string_expr}, '{MASK}')"
    return f"""struct(
        count(`{column}`) as populated,
        count(`{column}`) - count_if({has_mask} and {string_expr} rlike '{_MASKED_VALUE_PATTERN}') as readable,
        count_if(endswith({string_expr}, '{MASK}') and length({string_expr}) = {1 + len(MASK)}) as hinted) as `{column}`"""


def _measure_exposure(
    model_name: str, model_df: DataFrame, access_by_role: Mapping[str, AccessLevel]
) -> DataFrame:
    """Compute PII exposure metrics per role and tagged column. Views with equivalent plans are scanned once."""
    tags = get_column_tags(model_df)
    source_dfs = [model_df]
    source_index_by_role = {}
    for role in access_by_role:
        view_df = model_df.sparkSession.table(f"{role}_{model_name}")
        source_index_by_role[role] = next(
            (
                i
                for i, source_df in enumerate(source_dfs)
                if source_df.sameSemantics(view_df)
            ),
            len(source_dfs),
        )
        if source_index_by_role[role] == len(source_dfs):
            source_dfs.append(view_df)

    def aggregate_metrics(index: int, source_df: DataFrame) -> DataFrame:
        metric_exprs = [
            _build_exposure_metrics_sql(column, source_df.schema[column].dataType)
            for column in tags
        ]
        return source_df.selectExpr(
            f"{index} as number",
            f"struct({', '.join(['count(*) as n', *metric_exprs])}) as figures",
        )

    def build_row_sql(role: str, column: str | None) -> str:
        role_metrics = f"figures[{source_index_by_role[role]}]"
        column_literal = "null"
        classification_literal = "null"
        count_exprs = ("0L", "0L", "0L")
        if column:
            column_literal = f"'{column}'"
            classification_literal = f"'{tags[column].classification}'"
            count_exprs = (
                f"figures[0].`{column}`.populated",
                f"{role_metrics}.`{column}`.readable",
                f"{role_metrics}.`{column}`.hinted",
            )
        return f"""struct(
            '{role}' as role, '{access_by_role[role].value}' as access_level, '{Workforce.layers()[model_name]}' as layer,
            '{model_name}' as model, string({column_literal}) as column_name, string({classification_literal}) as classification, {role_metrics}.n as row_count,
            {count_exprs[0]} as populated_values, {count_exprs[1]} as readable_values, {count_exprs[2]} as hinted_values)"""

    metrics_df = reduce(
        DataFrame.union,
        [
            aggregate_metrics(index, source_df)
            for index, source_df in enumerate(source_dfs)
        ],
    )
    metrics_map_df = metrics_df.agg(
        expr("map_from_entries(collect_list(struct(number, figures))) as figures")
    )
    row_exprs = [
        build_row_sql(role, column)
        for role in access_by_role
        for column in tags or [None]
    ]
    return metrics_map_df.selectExpr(f"inline(array({', '.join(row_exprs)}))")


def create_and_audit_role_views(hr: Workforce, roles: Iterable[str]) -> DataFrame:
    """Create a ``<role>_<model>`` temp view for every role and model, and report its PII exposure.

    The report has one row per role, model and tagged column. ``populated_values`` counts non-null values
    before masking. In the role's view, ``readable_values`` counts unmasked values and ``hinted_values``
    counts those masked down to their first character. A model without PII has one row per role, with a
    null ``column_name``.
    """
    access_by_role = {role: access_of(role) for role in roles}
    if not all(role.isidentifier() for role in access_by_role):
        raise ValueError(
            "A role names views, so it must consist of letters, digits and underscores"
        )

    def register_and_audit_views(model_name: str) -> DataFrame:
        masked_by_access = {
            access: hr.model(model_name, access)
            for access in {AccessLevel.FULL, *access_by_role.values()}
        }
        for role, access in access_by_role.items():
            masked_by_access[access].createOrReplaceTempView(f"{role}_{model_name}")
        return _measure_exposure(
            model_name, masked_by_access[AccessLevel.FULL], access_by_role
        )

    hr.set_up(*hr.feeds)
    return reduce(
        DataFrame.union,
        run_concurrently(hr.spark, register_and_audit_views, hr.layers()),
    )
