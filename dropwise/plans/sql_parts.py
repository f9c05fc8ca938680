"""DuckDB SQL fragments shared by several plans. Each recorded table is available as a view of the same name."""

from dropwise.sources.feeds import INTEGER, NUMBER, TEXT, TIME, Feed

DATED_SALES = """(
    SELECT * FROM (
        SELECT *, try_strptime(sale_date, '%Y%m%d')::DATE AS day
        FROM article_sales WHERE regexp_full_match(sale_date, '[0-9]{8}')
    ) WHERE day >= DATE '0001-01-01'
)"""

WEEK_START = "day - ((isodow(day) + 3) % 7)::INTEGER"

TIMESTAMPED_INVOICES = """(
    SELECT *, CASE
        WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND sale_date NOT LIKE '%0000'
            AND regexp_full_match(sale_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
        THEN try_strptime(sale_date || ' ' || sale_time, '%m/%d/%Y %H:%M')
    END AS sold_at
    FROM supermarket_invoices
)"""

RATING_LABEL = """CASE
    WHEN isnan(rating) OR rating < 5 THEN 'Bad' WHEN rating < 8 THEN 'Average'
    WHEN rating < 9 THEN 'Good' WHEN rating >= 9 THEN 'Amazing'
END"""

# All non-hidden files, each with a list of its non-blank lines.
VISIBLE_FILES = r"""(
    SELECT *, regexp_replace(lines[1], '^\x{FEFF}', '') AS header_line FROM (
        SELECT *, list_filter(
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '[\r\n]'),
            lambda line: regexp_matches(line, '[^\x00-\x20]')
        ) AS lines
        FROM csv_files WHERE file_name[1] NOT IN ('.', '_')
    )
)"""

# Splits `line_text` into a list of CSV cells.
CELLS = """list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
)"""

_CELL_PATTERNS = {
    INTEGER: (r"[+-]?[0-9]+", "INTEGER"),
    NUMBER: (r"NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"),
    TIME: (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?",
        "TIMESTAMP",
    ),
}


def file_lines_sql(feed: Feed, file_condition: str = "true") -> str:
    """Build a subquery of the non-header lines in a feed's files, as `file_id`, `line_text` and a list of `cells`."""
    return f"""(
        SELECT *, {CELLS} AS cells
        FROM (
            SELECT file_id, unnest(lines[2:]) AS line_text
            FROM {VISIBLE_FILES} WHERE folder = '{feed.name}' AND {file_condition}
        )
    )"""


def cast_cell_sql(feed: Feed, column_name: str) -> str:
    """Build an expression that casts the cell for `column_name` to its type, or yields null if parsing fails."""
    index = feed.columns.index(column_name)
    cell = f"cells[{index + 1}]"
    cell_type = feed.fields[index].type
    if cell_type == TEXT:
        return cell
    pattern, sql_type = _CELL_PATTERNS[cell_type]
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN try_cast({cell} AS {sql_type}) END"


def line_error_sql(feed: Feed) -> str:
    """Build an expression for the reason a line's `cells` fail schema validation, or null if they are valid."""
    parse_error_clauses = (
        f"WHEN cells[{position}] IS NOT NULL AND {cast_cell_sql(feed, name)} IS NULL THEN '{name}'"
        for position, name in enumerate(feed.columns, start=1)
    )
    return f"CASE WHEN len(cells) <> {len(feed.columns)} THEN 'cell_count' {' '.join(parse_error_clauses)} END"


def parse_files_sql(feed: Feed, file_condition: str = "true") -> str:
    """Build a query that parses a feed's files into typed rows."""
    columns = ", ".join(
        f"{cast_cell_sql(feed, name)} AS {name}" for name in feed.columns
    )
    return f"SELECT {columns} FROM {file_lines_sql(feed, file_condition)}"


def assign_windows_sql(
    relation: str, time_column: str, size_seconds: int, slide_seconds: int
) -> str:
    """Build a subquery that emits each row once per window containing it, with `window_start` and `window_end`."""
    slide_interval = f"to_seconds({slide_seconds})"
    return f"""(
        SELECT *, window_start + to_seconds({size_seconds}) AS window_end FROM (
            SELECT *, time_bucket({slide_interval}, {time_column}, TIMESTAMP '1970-01-01')
                - unnest(range({size_seconds // slide_seconds + 1})) * {slide_interval} AS window_start
            FROM {relation}
        ) WHERE {time_column} < window_end
    )"""
