"""Small made-up tables with odd rows that the tests of this folder share."""

from __future__ import annotations

PROSE = "The quiet river runs past the old mill and turns south before it meets the sea near a small harbour town."

#: Made up for the tests: nulls, empty and blank texts, repeats, odd characters.
TEXTS = [
    (1, PROSE),
    (2, PROSE),
    (3, PROSE.upper() + "!"),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "one"),
    (8, "one two"),
    (9, "ünï cödé x y \U0001f600 é"),
    (10, "a  b\n\n\nc ,. d\0e <|endoftext|> 'll"),
    (11, "word " * 30_000),
    (12, "\n".join(["a repeated line of text"] * 20)),
    (None, "a text without an id"),
]


def documents(spark, rows=TEXTS):
    """The rows as documents, with further columns whose names operators also use."""
    schema = "doc_id long, text string, score double, component_id string, ids string, language string"
    return spark.createDataFrame([(*row, None, "x", "y", None) for row in rows], schema)
