"""DuckDB reference queries for the chatbot jobs, run against views named after the input tables."""

from hoptally.plans.networks.sql import REFRESHED_DISTANCES, with_all_pairs

_QUESTION_CTES = """
    slots AS (
        SELECT DISTINCT question_id, network_id, asked_at,
               regexp_extract(regexp_replace(trim(utterance, ' '), '[?]$', ''),
                              '(?is)^what is the distance from (.*?) to (.*)$', ['s', 'd']) AS found,
               trim(found['s'], ' ') AS s, trim(found['d'], ' ') AS d
        FROM chat_questions),
    asked AS (
        SELECT question_id, network_id, asked_at,
               if(s != '' AND d != '', s, NULL) AS source, if(s != '' AND d != '', d, NULL) AS destination
        FROM slots)"""

_STATUS_EXPR = """
    CASE WHEN source IS NULL THEN 'not_understood' WHEN distance IS NULL THEN 'unknown'
         WHEN distance = -1 THEN 'unreachable' ELSE 'answered' END AS status"""

ANSWERS = f"""
    WITH {_QUESTION_CTES}
    SELECT question_id, network_id, source, destination, distance, {_STATUS_EXPR}
    FROM asked LEFT JOIN stored_distances USING (network_id, source, destination)"""

ANSWERS_AFTER_REFRESH = f"""
    WITH {_QUESTION_CTES}
    SELECT question_id, network_id, distance, {_STATUS_EXPR}
    FROM asked LEFT JOIN ({REFRESHED_DISTANCES}) USING (network_id, source, destination)"""

TOP_UNANSWERED_PAIRS = f"""
    SELECT network_id,
           row_number() OVER (PARTITION BY network_id ORDER BY count(*) DESC, source, destination)::INT AS rank,
           source, destination, count(*) AS questions
    FROM ({ANSWERS}) WHERE status = 'unknown' GROUP BY network_id, source, destination QUALIFY rank <= 20"""

ANSWERS_AS_OF = f"""
    {with_all_pairs("true")}, {_QUESTION_CTES},
    in_force AS (
        SELECT question_id, source, destination, first(message_id ORDER BY age) AS message_id
        FROM asked LEFT JOIN valid ON valid.network_id = asked.network_id AND sent_at <= asked_at
        WHERE source IS NOT NULL GROUP BY ALL)
    SELECT question_id, message_id, distance
    FROM in_force LEFT JOIN all_pairs USING (message_id, source, destination)"""
