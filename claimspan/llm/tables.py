"""Table definitions for a text corpus."""

from claimspan.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)
LABELS = Table(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, key=("doc_id",)
)
# Stored floats are widened to doubles without loss of precision.
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}, key=("vec_id",)
)
