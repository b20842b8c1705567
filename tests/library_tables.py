"""Tables of a small lending library whose declared keys are partly broken.

Made up for the tests. Each table's report row is worked out by hand beside its rows.
"""

from keyaudit.spec import ForeignKey, TableSpec

SCHEMAS = {
    "branches": "code string, city string",
    "books": "isbn string, copy int, branch string",
    "members": "member_no long, name string",
    "loans": "loan_no int, member_no long, days int",
    "ratings": "member_no long, isbn string, year int",
}

ROWS = {
    # The declared key column ``wing`` does not exist; ``code`` alone has no fault.
    "branches": [("N", "Oslo"), ("S", "Bergen"), ("E", None), ("W", "Oslo")],
    # (dune, 1) twice: 1 surplus row. One null copy. 2 of 8 rows: 25.0.
    # Branch X is unknown and one is null: 2 of 8 references: 25.0.
    "books": [
        ("dune", 1, "N"), ("dune", 1, "S"), ("dune", 2, "S"), ("emma", 1, "X"),
        ("emma", None, "E"), ("ulysses", 1, None), ("ulysses", 2, "W"), ("ulysses", 3, "W"),
    ],
    # Number 2 three times: 2 surplus rows. One null. 3 of 6 rows: 50.0.
    "members": [(1, "Ada"), (2, "Bo"), (2, "Bo"), (2, "Cy"), (3, "Di"), (None, "Ed")],
    # Loan numbers are unique. Members 9 and null are unknown, member 2 is ambiguous in two
    # rows: 4 of 7 references, 57.14 cut to 57.1. The declared column ``desk`` does not exist.
    "loans": [(1, 1, 7), (2, 2, 7), (3, 2, None), (4, 3, 14), (5, 9, 7), (6, None, 7), (7, 3, 30)],
    # Three rows have a null; (1, dune, 2020) and the all-null key occur twice: 5 of 5 rows.
    "ratings": [(1, "dune", 2020), (1, "dune", 2020), (None, "dune", 2021), (None, None, None), (None, None, None)],
}

SPECS = [
    TableSpec("branches", ("code", "wing")),
    TableSpec("books", ("isbn", "copy"), (ForeignKey("branch", "branches", "code"),)),
    TableSpec("members", ("member_no",)),
    TableSpec("loans", ("loan_no",), (ForeignKey("member_no", "members", "member_no"), ForeignKey("desk", "branches", "code"))),
    TableSpec("ratings", ("member_no", "isbn", "year")),
]

EXPECTED_REPORT = [
    ("books", 25.0, 25.0, "N"),
    ("branches", 0.0, 0.0, "Y"),
    ("loans", 0.0, 57.1, "N"),
    ("members", 50.0, 0.0, "N"),
    ("ratings", 100.0, 0.0, "N"),
]


def tables(spark):
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}
