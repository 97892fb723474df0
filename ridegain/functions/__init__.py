"""Column expressions for calendar logic, business rules and uplift calculations."""
