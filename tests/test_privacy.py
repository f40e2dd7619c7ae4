"""Test that PII is never exposed to unauthorized roles. All personal data here is fictional."""

import pyarrow.parquet as pq
import pytest

from martloom.operators.masking import (
    CONFIDENTIAL,
    SENSITIVE,
    AccessLevel,
    PiiTag,
    get_column_tags,
    mask,
    tag_columns,
)
from martloom.plans.workforce import privacy, queries
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.policy import access_of, derive_model_tags
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    get_formatted_plan,
    list_scratch_files,
)


@pytest.mark.parametrize(
    ("access", "expected"),
    [
        (AccessLevel.FULL, [("😀na", 5, 7, 1), ("", 6, 8, 2), (None, None, None, 3)]),
        (
            AccessLevel.PARTIAL,
            [("😀****", None, None, 1), ("****", None, None, 2), (None, None, None, 3)],
        ),
        (
            AccessLevel.NONE,
            [("****", None, None, 1), ("****", None, None, 2), (None, None, None, 3)],
        ),
    ],
)
def test_masking_applies_pii_tags_and_preserves_types(spark, access, expected):
    tags = {
        "name": PiiTag("NAME", CONFIDENTIAL),
        "pin": PiiTag("ID", CONFIDENTIAL),
        "pay": PiiTag("PAY", SENSITIVE),
    }
    unmasked_rows = [("😀na", 5, 7, 1), ("", 6, 8, 2), (None, None, None, 3)]
    df = make_df(spark, "name string, pin int, pay int, id int", unmasked_rows)
    masked_df = mask(tag_columns(df, tags), access)
    assert (to_multiset(masked_df), masked_df.dtypes, get_column_tags(masked_df)) == (
        to_multiset(expected),
        df.dtypes,
        tags,
    )


def test_unknown_roles_default_to_no_access():
    roles = ["Data Steward", "owner", "manager", "analyst", "intern"]
    assert [access_of(role).value for role in roles] == [
        "full",
        "full",
        "partial",
        "none",
        "none",
    ]


def test_audit_report_detects_unmasked_view(spark, messy_dir, monkeypatch):
    monkeypatch.setattr("martloom.plans.domain.mask", lambda df, access: df)
    monkeypatch.setattr(
        Workforce, "layers", classmethod(lambda cls: {"employees_base": "stg"})
    )
    report = privacy.create_and_audit_role_views(
        Workforce.from_folder(spark, messy_dir), ["visitor"]
    ).collect()
    assert report and all(
        row.readable_values == row.populated_values > 0 for row in report
    )


def test_extract_leaves_no_unmasked_data_in_scratch(spark, messy_dir, tmp_path):
    files_before = list_scratch_files(spark)
    assert queries.employee_mart_masked(spark, messy_dir, str(tmp_path)).count() > 0
    assert list_scratch_files(spark) <= files_before


def test_extract_files_keep_pii_tags_and_mask_compensation(spark, messy_dir, tmp_path):
    queries.compensation_masked_extract(spark, messy_dir, str(tmp_path))
    files = list(tmp_path.rglob("*.parquet"))
    assert files and all(file.is_relative_to(tmp_path / "none") for file in files)
    for file in files:
        table = pq.read_table(file)
        assert (
            table["salary_amount"].null_count
            == table["bonus_target_pct"].null_count
            == table.num_rows
        )
        assert get_column_tags(spark.read.parquet(str(file))).keys() == {
            "salary_amount",
            "bonus_target_pct",
        }


def test_history_views_do_not_recompute_refresh_joins(spark, messy_dir):
    queries.hr_models_masked_by_role(spark, messy_dir, roles=["owner", "intern"])
    for model in ("employee_job_history", "employee_comp_history"):
        unmasked_df, masked_df = spark.table(f"owner_{model}"), spark.table(
            f"intern_{model}"
        )
        assert "Exchange" not in get_formatted_plan(unmasked_df) + get_formatted_plan(
            masked_df
        )
        assert_matches_sql(unmasked_df, messy_dir, model)
        assert {row.first_name for row in masked_df.collect()} - {None} == {"****"}
