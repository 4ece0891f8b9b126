"""Declared schemas of the corpus tables in a snapshot."""

from macroloom.schemas import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
