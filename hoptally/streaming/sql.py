"""DuckDB reference queries for the streaming jobs' final output, over views named after the input tables."""

from hoptally.plans.chatbot.sql import ANSWERS
from hoptally.plans.distances.sql import apply_changes_sql
from hoptally.plans.networks.sql import WITH_CURRENT_PAIRS
from hoptally.plans.orders.sql import PARSED_RECORDS, EXPORT_PREDICATE
from hoptally.plans.registers.sql import WITH_DECODED_REQUESTS
from hoptally.plans.routes.sql import with_routes_from
from hoptally.plans.words.sql import top_twenty_sql, tokenize_sql

_WORD_OCCURRENCES = (
    f"(SELECT written_at, unnest({tokenize_sql('line')}) AS word FROM corpus_lines)"
)
_ORIGIN = """
    SELECT source FROM trip_requests WHERE source IS NOT NULL GROUP BY source ORDER BY count(*) DESC, source LIMIT 1"""

EXPORTED_RECORDS = f"""
    WITH {PARSED_RECORDS} SELECT * EXCLUDE (line_id, status) FROM parsed WHERE status = 'ok' AND {EXPORT_PREDICATE}"""

WORD_COUNTS = f"SELECT word, count(*) AS n, max(written_at) AS last_seen FROM {_WORD_OCCURRENCES} GROUP BY word"

DAILY_TOP_WORDS = f"""
    WITH counts AS (
        SELECT written_at::DATE AS day, word, count(*) AS n FROM {_WORD_OCCURRENCES} WHERE day IS NOT NULL GROUP BY ALL)
    {top_twenty_sql("counts", "day")}"""

REGISTER_VALUES = f"{WITH_DECODED_REQUESTS} SELECT register_id, num, request_id, written_at FROM registers"

HOURLY_TRAFFIC = f"""
    {WITH_DECODED_REQUESTS}
    SELECT date_trunc('hour', sent_at) AS hour_start, receiver, count(*) FILTER (method = 'GET') AS reads,
           count(num) AS writes, count(*) FILTER (method != 'GET' AND num IS NULL) AS errors
    FROM requests GROUP BY ALL"""

QUESTION_ANSWERS = f"SELECT question_id, distance, status FROM ({ANSWERS})"

QUESTION_SESSIONS = """
    WITH turns AS (SELECT DISTINCT question_id, user_id, asked_at FROM chat_questions WHERE user_id IS NOT NULL),
    gaps AS (SELECT *, asked_at - lag(asked_at) OVER (PARTITION BY user_id ORDER BY asked_at) AS gap FROM turns),
    sessions AS (
        SELECT *,
               count(*) FILTER (gap > INTERVAL 300 SECONDS) OVER (PARTITION BY user_id ORDER BY asked_at) AS session_no
        FROM gaps)
    SELECT user_id, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*) AS turns
    FROM sessions GROUP BY user_id, session_no"""

CURRENT_DISTANCES = f"{WITH_CURRENT_PAIRS} SELECT network_id, source, destination, distance, message_id FROM all_pairs"

CHANGED_TABLE = apply_changes_sql("'put', 'delete'")

ORIGIN_DISTANCES = f"""
    {with_routes_from(_ORIGIN)}
    SELECT city, coalesce(hops, -1) AS distance FROM cities LEFT JOIN routes ON destination = city"""
