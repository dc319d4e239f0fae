"""Small input tables of edge-case rows. All names, chat turns and malformed records are synthetic test data."""

import json
from datetime import date
from math import inf, nan

from tests.support import at

HEADER = "OrderID,CustomerID,ProductName,Category,Price,OrderDate,Quantity,City,PaymentMethod,OrderStatus"


def order(order_id, **overrides):
    """Build an order row by applying `overrides` to values that pass the default filter."""
    fields = {
        "order_id": order_id,
        "customer_id": 7,
        "product_name": "Lamp",
        "category": "Electronics",
        "price": 400.5,
        "order_date": date(2023, 5, 17),
        "quantity": 2,
        "city": "Hub",
        "payment_method": "PayPal",
        "order_status": "Delivered",
    }
    return tuple({**fields, **overrides}.values())


def graph_body(graph):
    return json.dumps({"graph": graph})


_ORDERS = [
    order(1),
    order(1),
    order(1, order_status="Returned"),
    order(None, customer_id=None, order_date=None, quantity=None, city=None),
    order(2, price=300.0),
    order(3, price=300.01, quantity=-1, city="B"),
    order(4, price=nan, order_status="Shipped"),
    order(5, price=None, order_status="Pending", city="Nowhere"),
    order(6, price=inf, quantity=-(2**63), category="Toys", city="E"),
    order(7, price=-5.0, category=None, city=""),
    order(8, category="electronics", city="Island"),
    order(9, payment_method=" PayPal"),
    order(10, category="Home/Garden, etc.", payment_method="a=b%20"),
    order(11, category=""),
    order(12, product_name='  a, "b" \\ c\nd  ', city="x->y"),
    order(13, product_name="NA", order_status=""),
    order(14, product_name="町" * 3000, price=1e21, city="A"),
    order(2**63 - 1, product_name=None, order_status=None),
    (None,) * 10,
]

_CSV_FILES = {
    "a.csv": [
        HEADER,
        "1,7,Lamp,Electronics,301,2023-01-02,1,Hub,PayPal,Shipped",
        "1,7,Lamp,Electronics,301,2023-01-02,1,Hub,PayPal,Shipped",
        "",
        '2,7," a, ""b"" \\","Electronics","3.5e2",2023-01-02,1,5" nail,PayPal,"NA"',
        ",7,No id,Electronics,999,,,,PayPal",
        "20,7,Exactly,Electronics,300,2023-01-02,1,Hub,PayPal,Shipped",
        "21,7,Missing,Electronics,NaN,2023-01-02,1,Hub,PayPal,Shipped",
    ],
    "new 100%+/b=1.csv": [
        HEADER,
        "1,8,Restated,Electronics,500,2023-01-03,1,Hub,PayPal,Returned",
        '22,7,"Unclosed,Electronics,500,2023-01-02,1,Hub,PayPal,Shipped',
        '23,7,"Closed"early,Electronics,500,2023-01-02,1,Hub,PayPal,Shipped',
        "24,7,Long,Electronics,500,2023-01-02,1,Hub,PayPal,Shipped,",
        "25,7,Dollars,Electronics,$412.50,2023-01-02,1,Hub,PayPal,Shipped",
        "26,7,No such day,Electronics,500,2023-02-30,1,Hub,PayPal,Shipped",
        "9223372036854775808,7,Overflow,Electronics,500,2023-01-02,1.0,Hub,PayPal,Shipped",
        "27",
        " ",
    ],
    "_only header.csv": [HEADER],
    "": ["28,7,Carriage\rreturn,Electronics,500,2023-01-02,1,Hub,PayPal,Shipped\r"],
}

_CORPORA = {
    1: [
        "The Quick-Brown_fox, the FOX!",
        "Straße STRASSE ﬁn FIN",
        "...",
        "don't don t",
        " ",
        "\r",
        "x y",
        "",
        "unread",
    ],
    2: ["", "never counted"],
    3: ["the and of"],
    -4: [
        "ΟΔΟΣ οδος µ μ 町　町\x1c町\xa0町",
        "x@y.org 3.14 #tag",
        " ".join(f"w{n % 30}" for n in range(500)),
    ],
}

_GRAPH_MESSAGES = [
    (1, at(0), 1, graph_body("A->B,B->C,C->D")),
    (2, at(60), 1, graph_body("A->B,A->C,B->E,C->D,D->E")),
    (2, at(60), 1, graph_body("A->B,A->C,B->E,C->D,D->E")),
    (3, at(30), 1, graph_body("A->C,A->B,B->D,C->D")),
    (4, at(90), 1, graph_body("A->B,")),
    (5, at(0), 2, graph_body('A->A,A->B,A->B, B->,->é"\\,a-->>b')),
    (6, at(0), 2, graph_body("A->B->C")),
    (7, at(0), 3, None),
    (8, at(0), 3, '{"graph": "A->B"'),
    (9, at(0), 3, '{"graph": 7}'),
    (10, at(0), 3, '{"Graph": "A->B", "data": {"graph": "A->B"}}'),
    (11, at(0), 3, '[{"graph": "A->B"}]'),
    (12, at(0), 3, graph_body("")),
    (13, at(0), 3, '{"graph": "A->B"} and more'),
    (15, at(5), 4, graph_body("X->Y")),
    (14, at(5), 4, graph_body("Y->X")),
    (16, at(0), 5, graph_body("->")),
    (17, at(1), 5, graph_body("->")),
]

_UTTERANCES = [
    (at(0), 1, 1, "What is the distance from A to D ?", "distance"),
    (at(300), 1, 1, "  WHAT IS THE DISTANCE FROM  A  TO E?  ", "distance"),
    (at(601), 1, 1, "what is the distance from B to A", None),
    (at(601), 1, 1, "What is the distance from A to B to C??", None),
    (at(-1), 2, 1, "What is the distance from A to B?", None),
    (at(3500), 2, 1, "What is the distance from a to a?", None),
    (at(3700), 2, 3, "What is the distance from A to B?", "distance"),
    (at(7300), 2, 1, "What is the distance from  to B?", None),
    (at(30), None, 1, "What is the distance from A to C?", None),
    (at(30), None, 1, "What is the distance from A\nB to C?\n", None),
    (at(40), 3, 1, None, "other"),
    (at(41), 3, 1, "", None),
    (at(42), 3, 1, "where is my parcel?", "other"),
]

_LINKS = [
    *[("Hub", city) for city in ("B", "A", "A", "", "x->y", "Hub")],
    *[
        ("A", "C"),
        ("B", "C"),
        ("C", "D"),
        ("D", "C"),
        ("D", "E"),
        ("", "Hub"),
        ("x->y", "E"),
        (" A", "a"),
    ],
    *[("Island", "Island"), (None, "Ghost"), ("Ghost", None), (None, None)],
    *[(f"chain {n}", f"chain {n + 1}") for n in range(30)],
    ("E", "chain 0"),
    *[
        (junction, f"suburb {n}")
        for junction in ("Hub", "", "O'Neil\\`")
        for n in range(32)
    ],
]

_TRIPS = [
    *[
        ("Hub", "C"),
        ("Hub", "C"),
        ("Hub", "E"),
        ("", "chain 30"),
        ("C", "Hub"),
        ("chain 25", "chain 29"),
        (" A", "a"),
    ],
    *[
        ("A", "A"),
        ("chain 28", "chain 28"),
        ("Nowhere", "Nowhere"),
        ("Nowhere", "A"),
        ("A", "Ghost"),
    ],
    *[(None, "A"), ("Hub", None), (None, None)],
]

_REQUESTS = [
    (1, at(0), 1, "GET", None, "front-1"),
    (2, at(10), 1, "POST", '{"num": 1000}', "front-1"),
    (2, at(10), 1, "POST", '{"num": 1000}', "front-1"),
    (3, at(10), 1, "GET", '{"num": 5}', None),
    (4, at(10), 1, "POST", '{"num": "1000"}', None),
    (5, at(3700), 1, "POST", '{"old": {"num": 1}, "num": -3.0}', "front-2"),
    (6, at(5), 1, "POST", '{"num":9223372036854775807}', "front-2"),
    (7, at(7300), 1, "POST", '{"num": 9223372036854775808}', "front-2"),
    (8, at(7301), 1, "GET", None, None),
    (9, at(0), 2, "POST", '{"num": 3.5}', ""),
    (10, at(1), 2, "POST", "{'num': 3}", ""),
    (11, at(2), 2, "POST", None, None),
    (12, at(3), 2, "POST", '{"Num": 3}', ""),
    (13, at(4), 2, "PUT", '{"num": 3}', ""),
    (14, at(5), 2, "get", None, None),
    (15, at(0), 3, "POST", '{"num": 0}', ""),
]

_QUESTIONS = [(question_id, *turn) for question_id, turn in enumerate(_UTTERANCES, 1)]

EDGE_CASE_TABLES = {
    "order_sheet": _ORDERS,
    "order_csv_lines": [
        (100 * file_no + line_no, name, line)
        for file_no, (name, lines) in enumerate(_CSV_FILES.items())
        for line_no, line in enumerate(lines)
    ],
    "corpus_lines": [
        (
            (line_no - 2) * 2**40 + corpus_id,
            corpus_id,
            at(30_000 * line_no) if line_no != 1 else None,
            line,
        )
        for corpus_id, lines in _CORPORA.items()
        for line_no, line in enumerate(lines)
    ][::-1],
    "documents": [
        (1, "Groß\n\ngross klein", "de"),
        (2, "groß", "de"),
        (3, None, "de"),
        (4, "x", None),
        (5, "a", "en"),
    ],
    "route_messages": _GRAPH_MESSAGES,
    "stored_distances": [
        *[
            (1, "A", "B", 1),
            (1, "A", "C", None),
            (1, "A", "E", 3),
            (1, "B", "A", -1),
            (1, "Old", "A", 1),
        ],
        *[
            (3, "A", "B", 1),
            (3, "A,", "B", 1),
            (3, "A", "x->y", 1),
            (3, "a-", ">b", 1),
            (3, 'é"\\\t', "", 1),
        ],
    ],
    "distance_changes": [
        (1, at(0), 1, "A", "B", "put", 5),
        (2, at(9), 1, "A", "B", "delete", None),
        (3, at(5), 1, "A", "B", "put", 6),
        (5, at(0), 1, "A", "E", "put", None),
        (4, at(0), 1, "A", "E", "delete", None),
        (6, at(0), 9, "", "", "put", 0),
        (6, at(0), 9, "", "", "put", 0),
        (7, at(0), 9, "Absent", "", "delete", None),
        (8, at(0), 1, "B", "A", "PUT", 4),
    ],
    "chat_questions": [*_QUESTIONS, _QUESTIONS[0], _QUESTIONS[0], _QUESTIONS[3]],
    "route_links": [
        ((index - 3) * 2**19, *link) for index, link in enumerate(_LINKS)
    ][::-1],
    "trip_requests": [(trip_id, *trip) for trip_id, trip in enumerate(_TRIPS)],
    "register_requests": _REQUESTS,
    "instance_associations": [
        (1, [{"role": 'own "role"', "profile": {"path": "x/full"}}]),
        (2, [{"role": "", "profile": {"path": "a/b/full"}}, {"role": "second"}]),
        (2, [{"role": "", "profile": {"path": "a/b/full"}}, {"role": "second"}]),
        (3, [{"profile": {"path": "full"}}]),
        (4, None),
        (5, []),
        (6, [None, {"role": "second"}]),
        (7, [{"profile": {"path": ""}}]),
        *[
            (8 + n, [{"profile": {"path": f"x/{name}"}}])
            for n, name in enumerate(["", "unknown", "none", "blank"])
        ],
        (12, [{"role": "reader"}]),
    ],
    "instance_profiles": [
        ("full", [{"role": "reader"}, {"role": "second"}]),
        ("none", []),
        ("blank", [None, {"role": "second"}]),
    ],
}
