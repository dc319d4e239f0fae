import itertools

from pyspark.sql import functions as F

from hoptally.functions.routes import parse_edge_endpoints, is_graph
from hoptally.sources.tables import literal_table


def parsed(spark, texts):
    df = literal_table(spark, [(text,) for text in texts], "text STRING")
    return dict(
        df.select(
            "text", F.when(is_graph(F.col("text")), parse_edge_endpoints("text"))
        ).collect()
    )


def test_edge_parsing_matches_python_split_on_short_strings(spark):
    def split_endpoints(text):
        edges = [edge_text.split("->") for edge_text in text.split(",")]
        return (
            list(itertools.chain(*edges))
            if all(len(edge) == 2 for edge in edges)
            else None
        )

    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product(" ->,", repeat=length)
    ]
    assert parsed(spark, texts) == {text: split_endpoints(text) for text in texts}


def test_large_graph_does_not_overflow_stack(spark):
    graph = ",".join(["a-b->c\n"] * 100_000)
    assert len(parsed(spark, [graph])[graph]) == 200_000
