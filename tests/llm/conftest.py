"""Small document tables with odd rows."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def build(*rows, extra=False):
        full = [(row[0], row[1], "en", row[2] if len(row) > 2 else "web", len(row[1] or "")) for row in rows]
        docs = spark.createDataFrame(full, DOCS)
        if extra:  # names that the operators also use
            for name in ("fingerprint", "removed", "size", "key", "parts", "digest", "start", "group_size"):
                docs = docs.selectExpr("*", f"'mine' AS {name}")
        return docs

    return build
