"""DuckDB SQL for the expected result of joining the employee and salary feeds."""

UPDATE_SALARY_PAIRS = """
SELECT e.arrival_id AS employee_arrival_id, s.arrival_id AS salary_arrival_id, employee_id,
       job_title, salary_id,
       (epoch_us(s.landed_at) - epoch_us(e.landed_at)) // 1000000 AS delay_seconds
FROM employee_updates e JOIN salary_updates s USING (employee_id)
WHERE s.landed_at BETWEEN e.landed_at AND e.landed_at + INTERVAL 168 HOUR
"""
