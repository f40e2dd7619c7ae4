"""PII tags, column lineage and role-based access levels for workforce data."""

from martloom.operators.masking import (
    CONFIDENTIAL,
    SENSITIVE,
    AccessLevel,
    PiiTag,
    strictest_tag,
)
from martloom.plans.workforce.columns import (
    CURRENT_JOB_COLUMN_MAP,
    CURRENT_PAY_COLUMN_MAP,
)
from martloom.plans.workforce.staging import EMPLOYEE_ATTRIBUTES

# Category and classification of each raw PII column.
RAW_TAGS = {
    "first_name": PiiTag("NAME", CONFIDENTIAL),
    "last_name": PiiTag("NAME", CONFIDENTIAL),
    "email": PiiTag("EMAIL", CONFIDENTIAL),
    "date_of_birth": PiiTag("SENSITIVE_DATE", SENSITIVE),
    "gender": PiiTag("NAME", SENSITIVE),
    "ethnicity": PiiTag("NAME", SENSITIVE),
    "salary_amount": PiiTag("FINANCIAL_PROFILE", SENSITIVE),
    "bonus_target_pct": PiiTag("FINANCIAL_PROFILE", SENSITIVE),
}

# Maps each derived column to its source columns. Entries must be in dependency order.
LINEAGE = {
    "attr_hash": EMPLOYEE_ATTRIBUTES,
    "employee_name": ("first_name", "last_name"),
    "manager_name": ("first_name", "last_name"),
    **{
        name: (source,)
        for name, source in (CURRENT_JOB_COLUMN_MAP | CURRENT_PAY_COLUMN_MAP).items()
    },
    "avg_salary": ("current_salary_amount",),
    "min_salary": ("current_salary_amount",),
    "max_salary": ("current_salary_amount",),
}

ROLE_ACCESS = {
    "data_steward": AccessLevel.FULL,
    "developer": AccessLevel.FULL,
    "owner": AccessLevel.FULL,
    "manager": AccessLevel.PARTIAL,
    "analyst": AccessLevel.NONE,
}


def access_of(role: str) -> AccessLevel:
    """Return a role's access level, ignoring case, spaces and underscores. Unknown roles get no PII access."""
    access_by_normalized_role = {
        name.replace("_", ""): access for name, access in ROLE_ACCESS.items()
    }
    return access_by_normalized_role.get(
        role.lower().replace(" ", "").replace("_", ""), AccessLevel.NONE
    )


def derive_model_tags(model: str) -> dict[str, PiiTag]:
    """Propagate the raw PII tags through the lineage. A derived column inherits its strictest source tag."""
    tags = dict(RAW_TAGS)
    for name, sources in LINEAGE.items():
        if source_tags := [tags[source] for source in sources if source in tags]:
            tags[name] = strictest_tag(source_tags)
    if model in ("departments_base", "jobs_base"):
        # In these models, attr_hash is computed from non-PII columns only.
        del tags["attr_hash"]
    return tags
