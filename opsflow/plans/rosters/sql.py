"""DuckDB SQL for the roster queries that do not require workbook parsing."""

_CELLS = ", ".join(
    f"""CASE WHEN list_contains(grid[1], '{name}')
             THEN coalesce(cells[list_position(grid[1], '{name}')], '') END AS {name}"""
    for name in "user_id first_name last_name location_id email job_title team".split()
)

MASTER_SHEET_RECORDS = f"""
SELECT sheet_id, row_no::INT AS row_no, org_name, {_CELLS}
FROM roster_sheets, unnest(grid) WITH ORDINALITY AS g(cells, row_no)
WHERE sheet_kind = 'master' AND row_no > 1
"""
