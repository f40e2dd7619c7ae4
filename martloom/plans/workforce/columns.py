"""Ordered output columns of the wide workforce models."""

JOB_DETAIL_COLUMNS = ("job_title", "job_family", "job_level", "grade_band")
DEPARTMENT_DETAIL_COLUMNS = ("department_name", "business_unit", "cost_center")
ASSIGNMENT_COLUMNS = (
    "job_id",
    *JOB_DETAIL_COLUMNS,
    "department_id",
    *DEPARTMENT_DETAIL_COLUMNS,
    "manager_employee_id",
    "manager_name",
    "location_code",
)
PAY = ("salary_amount", "bonus_target_pct", "currency_code")
NAME_COLUMNS = ("first_name", "last_name", "employee_name")
PERSONAL_DETAIL_COLUMNS = (
    "gender",
    "ethnicity",
    "date_of_birth",
    "hire_date",
    "termination_date",
    "employment_status",
    "employment_type",
    "is_active",
    "email",
)
DIMENSION_KEYS = ("employee_key", "department_key", "job_key")

_JOB_INTERVAL_COLUMNS = (
    "valid_from",
    "valid_to",
    *ASSIGNMENT_COLUMNS,
    "event_type",
    "is_current_job",
)
_PAY_INTERVAL_COLUMNS = (
    "valid_from",
    "valid_to",
    *PAY,
    "change_reason",
    "is_current_comp",
)

JOB_HISTORY_COLUMNS = ("employee_id", *NAME_COLUMNS, *_JOB_INTERVAL_COLUMNS)
PAY_HISTORY_COLUMNS = ("employee_id", *NAME_COLUMNS, *_PAY_INTERVAL_COLUMNS)
JOB_FACT_COLUMNS = (
    "employee_job_history_key",
    *DIMENSION_KEYS,
    "employee_id",
    "employee_name",
    *_JOB_INTERVAL_COLUMNS,
)
PAY_FACT_COLUMNS = (
    "employee_comp_history_key",
    *DIMENSION_KEYS,
    "employee_id",
    "employee_name",
    *_PAY_INTERVAL_COLUMNS,
)

# Map each output column to its source column in the employee's current job or pay interval.
CURRENT_JOB_COLUMN_MAP = {f"current_{name}": name for name in ASSIGNMENT_COLUMNS} | {
    "current_job_start_date": "valid_from"
}
CURRENT_PAY_COLUMN_MAP = {f"current_{name}": name for name in PAY} | {
    "current_salary_change_reason": "change_reason",
    "current_salary_effective_date": "valid_from",
}

SNAPSHOT_COLUMNS = (
    "employee_id",
    *NAME_COLUMNS,
    *PERSONAL_DETAIL_COLUMNS,
    *CURRENT_JOB_COLUMN_MAP,
    *CURRENT_PAY_COLUMN_MAP,
)
EMPLOYEE_DIMENSION_COLUMNS = (
    *DIMENSION_KEYS,
    "employee_id",
    "employee_name",
    "first_name",
    "last_name",
    *PERSONAL_DETAIL_COLUMNS,
    *CURRENT_JOB_COLUMN_MAP,
    *CURRENT_PAY_COLUMN_MAP,
    "years_of_service",
)
