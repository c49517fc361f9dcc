"""The feed's terms in DuckDB's SQL, shared by the statements beside the queries."""

from collections.abc import Mapping

FEED_TYPES = {
    "video_title": "VARCHAR",
    "views": "BIGINT",
    "channel_name": "VARCHAR",
    "channel_subscribers": "BIGINT",
    "likes": "BIGINT",
    "video_duration_minutes": "DOUBLE",
    "video_category": "VARCHAR",
}
FEED_COLUMNS = ", ".join(FEED_TYPES)
FEED_COLUMNS_ARRAY = str(list(FEED_TYPES))
FEED_TYPE_NAME = """CASE
    WHEN column_name IN ('views', 'channel_subscribers', 'likes') THEN 'LongType'
    WHEN column_name = 'video_duration_minutes' THEN 'DoubleType' ELSE 'StringType' END"""
PROCESSED_AT_EXPR = "'2024-02-01T06:00:00.000000' AS processed_at"

_TYPE_PATTERNS = {
    "BIGINT": "[+-]?[0-9]+",
    "DOUBLE": " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *",
    "DATE": "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}",
}


def parse_as(text: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return text
    matches = f"regexp_full_match({text}, '{_TYPE_PATTERNS[sql_type]}')"
    return f"CASE WHEN {matches} THEN try_cast(trim({text}) AS {sql_type}) END"


def parse_date(text: str) -> str:
    dashed = f"({text}[1:4] || '-' || {text}[5:6] || '-' || {text}[7:])"
    return parse_as(dashed, "DATE")


def extract_date_digits(key: str) -> str:
    return f"(nullif(regexp_extract({key}, '([0-9]{{8}})[.]csv$', 1), ''))"


def field_by_name(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def columns_by_position(types: Mapping[str, str] = FEED_TYPES) -> str:
    places = enumerate(types.items(), start=1)
    return ", ".join(
        f"{parse_as(f'fields[{i}]', kind)} AS {name}" for i, (name, kind) in places
    )


def columns_by_name(types: Mapping[str, str] = FEED_TYPES) -> str:
    return ", ".join(
        f"{parse_as(field_by_name(name), kind)} AS {name}"
        for name, kind in types.items()
    )


def is_unparsable(text: str, sql_type: str) -> str:
    return f"({text} IS NOT NULL AND {parse_as(text, sql_type)} IS NULL)"


def multiset_difference(expected: str, actual: str) -> str:
    return f"""
SELECT *, 'missing' AS side, count(*) AS row_count
FROM (FROM {expected} EXCEPT ALL FROM {actual}) GROUP BY ALL
UNION ALL
SELECT *, 'unexpected', count(*) FROM (FROM {actual} EXCEPT ALL FROM {expected}) GROUP BY ALL"""


def _split_csv_line(line: str) -> str:
    pattern = """',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)'"""
    inside = """replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"')"""
    text = f"""nullif(if(f LIKE '"%', {inside}, f), '')"""
    return f"[{text} FOR f IN regexp_extract_all(',' || {line}, {pattern}, 1)]"


_HEADER_FIELDS = _split_csv_line("regexp_replace(header_line, '^' || chr(65279), '')")

# files: every upload with its header names. daily: each bucket's file of each day.
# records, daily_records: their lines that are not blank, split into fields.
RAW_CTES = f"""
files AS (
    SELECT *, coalesce([nullif(lower(trim(n, ' ')), '') FOR n IN {_HEADER_FIELDS}], []) AS names,
        row_number() OVER (
            PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, file_id DESC
        ) = 1 AS is_current,
        if(bucket_name ILIKE '%test%', 'test', 'production') AS environment
    FROM feed_files
), daily AS (
    SELECT *, {parse_date(extract_date_digits("object_key"))} AS partition_date FROM files
    WHERE is_current AND partition_date IS NOT NULL
        AND regexp_full_match(object_key, '(sns_advertisement)?_[0-9]{{8}}[.]csv')
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, partition_date ORDER BY length(object_key) DESC
    ) = 1
), split_lines AS (
    SELECT *, {_split_csv_line("line_text")} AS fields FROM feed_lines
    WHERE NOT regexp_full_match(line_text, '[\\x00-\\x20]*')
), records AS (FROM files JOIN split_lines USING (file_id)
), daily_records AS (FROM daily JOIN split_lines USING (file_id)
), production_days AS (FROM daily WHERE bucket_name = 'ads-raw'
), production_records AS (FROM daily_records WHERE bucket_name = 'ads-raw')"""

# The first declared column of a record, read by name, whose text is not a number.
FIRST_UNPARSABLE_COLUMN = "CASE {} END".format(
    " ".join(
        f"WHEN {is_unparsable(field_by_name(n), kind)} THEN '{n}'"
        for n, kind in FEED_TYPES.items()
    )
)

# typed_check_rows: the hand-kept rows, typed like fields and dated on the day of the test file.
_TYPED_COLUMNS = ", ".join(
    parse_as(f"nullif({name}, '')", kind) + f" AS {name}"
    for name, kind in FEED_TYPES.items()
)
CHECK_ROWS_CTE = f"""
typed_check_rows AS (
    SELECT {_TYPED_COLUMNS},
        if(partition_date = 'yyyy-mm-dd', DATE '2024-01-15', {parse_as("partition_date", "DATE")})
            AS partition_date
    FROM check_rows
)"""

# notices: the elements that name a bucket and a key. requests: what each event asks for.
EVENT_CTES = f"""
parsed_events AS (
    SELECT DISTINCT event_id, sent_at, strftime(sent_at, '%Y%m%d') AS today,
        if(json_valid(payload), payload, NULL)::JSON AS body
    FROM trigger_events
), elements AS (
    SELECT *, unnest(json_extract(body, '$.Records[*]')) AS element,
        generate_subscripts(json_extract(body, '$.Records[*]'), 1)::INT AS record_no
    FROM parsed_events
), notices AS (
    SELECT event_id, sent_at, today, record_no,
        json_extract_string(element, '$.s3.bucket.name') AS bucket_name,
        json_extract_string(element, '$.s3.object.key') AS object_key,
        {extract_date_digits("object_key")} AS digits
    FROM elements
    WHERE json_type(element, '$.s3.bucket.name') = 'VARCHAR'
        AND json_type(element, '$.s3.object.key') = 'VARCHAR'
), requests AS (
    SELECT event_id, if(bucket_name ILIKE '%test%', 'test', 'production') AS environment,
        coalesce(digits, today) AS ver_date
    FROM notices WHERE record_no = 1
    UNION ALL
    SELECT event_id, 'production', today FROM parsed_events
    WHERE json_type(body) = 'OBJECT' AND (
        NOT json_exists(body, '$.Records') OR json_extract(body, '$.Records')::VARCHAR = '[]'
    )
)"""

# good_runs: with `turn`, their place in run order. last_runs: the last one of each date.
RUNS_CTE = f"""
good_runs AS (
    SELECT *, {parse_date("ver_date")} AS partition_date,
        row_number() OVER (ORDER BY run_at, run_id) AS turn
    FROM job_runs WHERE run_state = 'SUCCEEDED' AND partition_date IS NOT NULL
), last_runs AS (FROM good_runs QUALIFY turn = max(turn) OVER (PARTITION BY partition_date))"""
