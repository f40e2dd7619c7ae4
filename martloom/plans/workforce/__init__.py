"""The workforce domain: employees, departments, job roles, assignments and pay."""
