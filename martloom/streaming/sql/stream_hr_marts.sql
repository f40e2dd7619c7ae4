FROM ${d_employee_current}
