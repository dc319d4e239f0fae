"""Graph messages, such as {"graph": "A->B,B->C"}, each of which replaces one network's whole graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import once
from hoptally.functions.json_fields import json_member
from hoptally.functions.routes import ARROW, parse_edge_endpoints, is_edge, is_graph
from hoptally.operators.concat import concat_segments, merge_segments
from hoptally.operators.ranking import latest_per_key
from hoptally.sources.files import write_parquet
from hoptally.sources.scratch import materialize
from hoptally.sources.text_files import write_lines

MESSAGE_ORDER = ("sent_at", "message_id")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's `graph` string, if present, and a validation `status`.

    The status is the first match among 'bad_json' (not a JSON object), 'no_graph' ('graph' is missing or
    not a string), 'bad_edge' (a comma-separated token without exactly one arrow) and 'ok'.
    """
    member, graph = F.col("member"), F.col("graph")
    status = (
        F.when(~member["is_object"], "bad_json")
        .when(graph.isNull(), "no_graph")
        .when(~is_graph(graph), "bad_edge")
        .otherwise("ok")
    )
    return (
        messages.withColumn("member", once(json_member(F.col("body"), "graph")))
        .withColumn(
            "graph",
            F.when(member["is_object"] & (member["type"] == "STRING"), member["text"]),
        )
        .select(*messages.columns, graph, status.alias("status"))
    )


def get_valid_messages(messages: DataFrame) -> DataFrame:
    return (
        decode_messages(messages)
        .where("status = 'ok'")
        .select("network_id", *MESSAGE_ORDER, "graph")
    )


def get_current_graphs(messages: DataFrame) -> DataFrame:
    """Return each network's latest valid message, with its edge endpoints in `ends`."""
    latest = latest_per_key(get_valid_messages(messages), ["network_id"], MESSAGE_ORDER)
    return latest.select(
        "network_id", *MESSAGE_ORDER, parse_edge_endpoints("graph").alias("ends")
    )


def split_graphs_and_rejects(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into current graphs and rejected messages in a single pass.

    The graphs match `get_current_graphs`. Rejected messages are deduplicated and include `body` and `reason`.
    """
    decoded = decode_messages(messages).selectExpr(
        "network_id",
        *MESSAGE_ORDER,
        "status",
        "if(status = 'ok', graph, body) AS text",
        "if(status = 'ok', NULL, message_id) AS malformed_id",
    )
    deduplicated = materialize(
        latest_per_key(decoded, ["network_id", "malformed_id"], MESSAGE_ORDER),
        "messages",
    )
    return (
        deduplicated.where("status = 'ok'").select(
            "network_id", *MESSAGE_ORDER, parse_edge_endpoints("text").alias("ends")
        ),
        deduplicated.where("status != 'ok'").selectExpr(
            "network_id", *MESSAGE_ORDER, "text AS body", "status AS reason"
        ),
    )


def validate_messages(messages: DataFrame, destination: str) -> DataFrame:
    """Report each message's status, edge and city counts, and whether it is its network's latest valid message.

    Results are written to `<destination>/status=<status>` partitions. Only invalid messages retain
    their `body`.
    """
    is_valid = F.col("status") == "ok"
    results = decode_messages(messages).select(
        "network_id",
        *MESSAGE_ORDER,
        "status",
        F.when(is_valid, F.regexp_count("graph", F.lit(",")) + 1).alias("edges"),
        F.when(is_valid, F.size(F.array_distinct(parse_edge_endpoints("graph")))).alias(
            "cities"
        ),
        F.when(~is_valid, F.col("body")).alias("body"),
    )
    results = write_parquet(results.distinct(), destination, partition_by=["status"])
    valid = results.where(is_valid).select("network_id", *MESSAGE_ORDER)
    current_flags = latest_per_key(valid, ["network_id"], MESSAGE_ORDER).selectExpr(
        "message_id", "true AS is_current"
    )
    report = results.join(current_flags, "message_id", "left").fillna(
        {"is_current": False}
    )
    return report.select(
        "message_id", "network_id", "status", "edges", "cities", "is_current"
    )


def parse_edges(messages: DataFrame) -> DataFrame:
    """Explode each graph into one row per edge. Malformed edges get status 'error' instead of failing the job."""
    graphs = (
        decode_messages(messages)
        .where("graph IS NOT NULL")
        .select("message_id", "graph")
        .distinct()
    )
    edge_text = F.col("piece")
    is_valid = is_edge(edge_text)
    return graphs.select(
        "message_id", F.posexplode(F.split("graph", ",")).alias("edge_no", "piece")
    ).withColumns(
        {
            "src": F.when(is_valid, F.substring_index(edge_text, ARROW, 1)),
            "dst": F.when(is_valid, F.substring_index(edge_text, ARROW, -1)),
            "status": F.when(is_valid, "ok").otherwise("error"),
        }
    )


def encode_messages(distances: DataFrame, destination: str) -> DataFrame:
    """Rebuild each network's message from its one-hop distances, and write the messages as JSON Lines.

    Edges with a comma or an arrow in a city name are dropped because they would not round-trip. A message
    is a single value, so the final step holds each network's entire serialized graph in one row.
    """
    edges = distances.where("distance = 1").where(
        ~F.concat_ws(" ", "source", "destination").rlike(f",|{ARROW}")
    )
    edge_text = F.concat_ws(ARROW, "source", "destination")
    graphs = merge_segments(
        concat_segments(
            edges, "network_id", F.col("source"), ["destination"], edge_text
        ),
        "network_id",
    )
    body = F.to_json(F.struct(F.col("text").alias("graph")))
    messages = materialize(
        graphs.select("network_id", body.alias("body"), F.col("items").alias("edges")),
        "messages",
    )
    write_lines(messages, F.to_json(F.struct("network_id", "body")), destination)
    return messages
