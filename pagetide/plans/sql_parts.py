"""SQL fragments shared by the plans' queries."""

USABLE_VIEWS_SQL = """(
    SELECT * FROM pageviews
    WHERE view_counts > 0
      AND view_date IS NOT NULL AND project IS NOT NULL AND page_title IS NOT NULL
)"""

DAILY_VIEWS_SQL = f"""(
    SELECT view_date, project, page_title, sum(view_counts)::BIGINT AS total_views
    FROM {USABLE_VIEWS_SQL} GROUP BY ALL
)"""

DUMP_ROWS_SQL = r"""(
    SELECT file_path, line_text, file_name,
           regexp_extract(file_path, '^(.*)/', 1) AS folder,
           try_strptime(regexp_extract(file_name, '[0-9]{8}'), '%Y%m%d')::DATE AS view_date,
           CASE WHEN regexp_full_match(file_name, 'pageviews-[0-9]{8}-([01][0-9]|2[0-3])0000\.gz')
                THEN try_strptime(file_name[11:21], '%Y%m%d-%H') END AS file_hour,
           nullif(part[1], '') AS project,
           nullif(part[2], '') AS page_title,
           try_cast(regexp_extract(part[3], '^[+-]?[0-9]+$') AS BIGINT) AS view_counts,
           try_cast(regexp_extract(part[4], '^[+-]?[0-9]+$') AS BIGINT) AS response_size
    FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name,
                 string_split(line_text, ' ') AS part
          FROM dump_lines WHERE trim(line_text, ' ') <> '')
)"""

HOURLY_VIEWS_SQL = f"""(
    SELECT * FROM {DUMP_ROWS_SQL}
    WHERE view_counts > 0
      AND file_hour IS NOT NULL AND project IS NOT NULL AND page_title IS NOT NULL
)"""


def member(json_expr: str, *keys: str) -> str:
    """Build SQL to extract the JSON value at a key path, using the last of any duplicate keys."""
    for key in keys:
        position = f"list_position(list_reverse(json_keys({json_expr})), '{key}')"
        json_expr = f"json_extract({json_expr}, '$.*')[-{position}]"
    return json_expr


def text(*keys: str) -> str:
    """Build SQL to extract a field of `event` as text."""
    return f"({member('event', *keys)} ->> '$')"


def string(*keys: str) -> str:
    """Build SQL to extract a field of `event` if it is a JSON string, or null otherwise."""
    return f"CASE WHEN json_type({member('event', *keys)}) = 'VARCHAR' THEN {text(*keys)} END"


def _parse_json_sql(column: str) -> str:
    """Build SQL to parse strict JSON. DuckDB alone accepts NaN, Infinity and trailing commas."""
    masked_json = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_standard = rf"NOT regexp_matches({masked_json}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"(CASE WHEN json_valid({column}) AND {is_standard} THEN {column} END)::JSON"


EVENT_TIME_SQL = rf"""try_strptime(
    regexp_extract({text("meta", "dt")}, '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\dZ$'),
    '%Y-%m-%dT%H:%M:%SZ')"""

ARCHIVE_EVENTS_SQL = (
    f"(SELECT *, {_parse_json_sql('line_text')} AS event FROM archive_lines)"
)
ARCHIVE_EDITS_SQL = (
    f"(SELECT * FROM {ARCHIVE_EVENTS_SQL} WHERE {text('type')} = 'edit')"
)

TOPIC_EVENTS_SQL = f"""(
    SELECT *, {_parse_json_sql("decoded")} AS event
    FROM (SELECT *, try(decode(payload)) AS decoded FROM topic_records)
)"""
TOPIC_EDITS_SQL = f"(SELECT * FROM {TOPIC_EVENTS_SQL} WHERE {text('type')} = 'edit')"

FRAMES_SQL = rf"""(
    WITH lines AS (
        SELECT capture_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(feed_text, '\r?\n') AS parts FROM feed_captures)
    ), fields AS (
        SELECT *, split_part(line, ':', 1) AS field,
               regexp_extract(line, '^[^:]*: ?(.*)', 1, 's') AS content,
               count_if(line = '') OVER (PARTITION BY capture_id ORDER BY line_no) AS block
        FROM lines
    ), frames AS (
        SELECT capture_id,
               (row_number() OVER (PARTITION BY capture_id ORDER BY block))::INT AS frame_no,
               coalesce(nullif(arg_max(content, line_no) FILTER (field = 'event'), ''), 'message')
                   AS frame_name,
               string_agg(content, chr(10) ORDER BY line_no) FILTER (field = 'data') AS frame_data
        FROM fields GROUP BY capture_id, block HAVING bool_or(field = 'data')
    )
    SELECT *, CASE WHEN frame_name = 'error' THEN 'error'
                   WHEN frame_name <> 'message' THEN 'ignored'
                   WHEN frame_data = '' THEN 'empty'
                   WHEN event IS NULL THEN 'bad_json'
                   WHEN json_type(event) <> 'OBJECT' THEN 'not_object'
                   WHEN json_type({member("event", "meta")}) <> 'OBJECT' THEN 'bad_meta'
                   ELSE 'relayed' END AS outcome
    FROM (SELECT *, {_parse_json_sql("frame_data")} AS event FROM frames)
)"""
RELAYED_SQL = f"(SELECT * FROM {FRAMES_SQL} WHERE outcome = 'relayed')"


def events_where(condition: str, *required_cols: str) -> str:
    """Build a subquery of change events that match `condition` with non-null `required_cols`."""
    not_null_filters = "".join(f" AND {name} IS NOT NULL" for name in required_cols)
    unnested = "SELECT *, meta.id AS event_id, meta.dt AS event_time FROM change_events"
    return f"(SELECT * FROM ({unnested}) WHERE ({condition}){not_null_filters})"


def edits_with(*required_cols: str) -> str:
    return events_where("change_type = 'edit'", *required_cols)


def human_edits_with(*required_cols: str) -> str:
    return events_where("change_type = 'edit' AND is_bot IS NOT TRUE", *required_cols)


def requested_day(lag_days: int) -> str:
    """Build SQL to resolve the target date of a `run_requests` row, or null if it is invalid."""
    return rf"""CASE WHEN coalesce(date_arg, '') = '' THEN run_day - {lag_days}
        WHEN regexp_full_match(date_arg, '\d{{4}}-\d\d-\d\d') THEN try_cast(date_arg AS DATE) END"""
