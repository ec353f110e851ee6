"""Small test corpora. All texts, languages and toxic words are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": ["ta", "ro", "mi", "ken", "sul", "ba"],
    "bb": ["ö", "sch", "ung", "ber", "ta", "zu"],
    "cc": ["жа", "ко", "ли", "мир", "ну", "ст"],
}
TOXIC_WORDS = ["grobnik", "snarfhead", "plonkwit"]
SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "labels": pa.schema({"doc_id": "int64", "toxic": "int32"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 34 — 56",
    "ÉCOLE École no break\x1cor\x85here \x00 😀😀",
    "  It's <|endoftext|>  we'll ▁mark  \n\n  end ",
    "a" * 700 + " 漢字" * 3 + "漢字かな" * 200,
    "#*$%&|<> " * 30,
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row node score count place lines n_lines copy size draw _salt a.b".split()
)


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    return "".join(
        word + rng.choice([" "] * 14 + [".\n"]) for word in words(rng, word_count, lang)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def find_connected_components(
    node_ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum id in its connected component, by brute force."""
    component_ids = {node: node for node in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a corpus of regular documents plus nulls, duplicate rows, ids, texts and lines, and a very long text."""
    rng = random.Random(3)
    langs = rng.choices(list(SYLLABLES), k=160)
    texts = [generate_text(rng, rng.randint(25, 120), lang) for lang in langs]
    for index in range(0, 160, 5):
        texts[index] += f" {rng.choice(TOXIC_WORDS)} ta {rng.choice(TOXIC_WORDS)}"
    for index in range(1, 40, 5):
        texts[index] += (
            rng.choice(["\nAll rights reserved", "\n\t ALL rights reserved \r"]) * 2
            + "\nshort\n"
        )
    texts += [texts[2], texts[2].upper(), texts[3] + " ro", texts[4] + "\n" + texts[4]]
    texts += [generate_text(rng, 50_000), *EDGE_CASE_TEXTS]
    sources = ["big"] * 5 + ["small", None]
    documents = [
        dict(
            doc_id=index - 3,
            text=text,
            lang=lang,
            source=rng.choice(sources),
            n_chars=len(text) if text else None,
        )
        for index, (text, lang) in enumerate(zip(texts, langs + [None] * len(texts)))
    ]
    labels = [
        {"doc_id": index - 3, "toxic": int(index % 5 == 0)} for index in range(160)
    ]
    vectors = [
        [1, 0],
        [1, 0.1],
        [0, 1],
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
    ]
    return {
        "documents": [
            *documents,
            documents[6],
            documents[8] | {"doc_id": 4},
            documents[1] | {"doc_id": None},
            {},
        ],
        "labels": [
            *labels,
            labels[0],
            {"doc_id": 1},
            {"toxic": 1},
            {"doc_id": 9999, "toxic": 1},
        ],
        "embeddings": [
            {"vec_id": index, "embedding": vector, "label": 1}
            for index, vector in enumerate(vectors)
        ],
    }


def write_corpus(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each table as two Parquet files, adding columns with conflicting names. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            table = pa.Table.from_pylist(tables.get(name, [])[part::2], schema)
            for column in CONFLICTING_COLUMNS:
                table = table.append_column(column, pa.repeat("extra", len(table)))
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)
