"""Small test corpora. All texts, addresses and numbers are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelscore.llm.batches import arrow_schema
from reelscore.sources.tables import create_local_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Names that collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = (
    "Score _number _part _result _row_key _spans digest held_out holder host ids kept length "
    "lines node number offset path position row_key runs seed shard spans tokens"
).split()
LARGE_ID = 2**62


def make_words(
    seed: object, n_words: int, syllables: str = "ka lo mi nu pe ra si to"
) -> list[str]:
    """Generate deterministic synthetic words from random syllables."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def make_sentence(seed: object, n_words: int, **options) -> str:
    return " ".join(make_words(seed, n_words, **options)) + "."


def replace_words(
    words: Sequence[str], positions: Iterable[int], tag: object = ""
) -> str:
    """Join the words into a text, substituting placeholders at the given positions."""
    positions = set(positions)
    return " ".join(
        f"x{tag}y{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write a corpus with colliding columns. Omitted tables are empty; omitted fields are null."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        fields = arrow_schema(schema)
        records = [dict(zip(fields.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, fields)
        for column in COLLIDING_COLUMNS:
            table = table.append_column(
                column, pa.array(["mine"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def edge_case_texts() -> dict[int, str | None]:
    """Return edge-case texts keyed by unique document id."""
    passage = make_sentence("passage", 60)
    contact = "ann@example.com or +1 (555) 010-4477"
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "12 34 !!",
        "One",
        "one",
        "  two\nWORDS ",
        "two words",
        "É é İ ΣΑΣ é \U0001f3ac\x00 日本語。 <|endoftext|> it's\x1f\x85 J̌",
        passage,
        passage,
        passage.upper(),
        f"{make_sentence(1, 30)}\r\n{passage}\n\n{passage}\n{passage}",
        "la " * 400,
        f"\U0001f3ac mail {contact}, é 192.0.2.7 | 4111 1111 1111 1111 #$",
        make_sentence("item", 30),
        "z" * 9_000,
    ]
    long_text = "\n".join(make_sentence(line % 450, 100) for line in range(500))
    return {**dict(enumerate(texts, start=-2)), LARGE_ID: long_text}


def edge_case_vectors() -> list[tuple]:
    """Return invalid vectors (two copies each) and valid ones, including duplicate and null ids."""
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]] * 2
    valid = [
        [1.0, 0.0],
        [1.0, -0.0],
        [3e38, 1e37],
        [1e-44, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*enumerate([*invalid, *valid], start=-3), *[(LARGE_ID, [0.0, 2.0])] * 2]
    return [
        *rows,
        (None, [0.0, 5.0]),
        (None, [7.0]),
        (None, None),
        (50, [1.0] * 20_000),
    ]


def edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, ties, duplicate rows and a very long text."""
    return [
        *[(1, 0, "user", "Hello?")] * 2,
        (1, 0, "assistant", "Hello! \t\n"),
        (1, None, "system", "Be brief."),
        (2, None, None, None),
        (3, -5, None, "Who am I?"),
        (3, 5, "", "\U0001f3ac\u00a0"),
        (4, 0, "User", " \x0b\r"),
        (None, 1, "unknown", "Lost."),
        (None, 2, "agent", "Found."),
        (LARGE_ID, LARGE_ID, "user", make_sentence("long", 100_000)),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every table, including duplicate and null ids."""
    duplicate_text = make_sentence("twice", 40)
    docs = [
        (doc_id, text, "ka" if doc_id % 4 else None)
        for doc_id, text in edge_case_texts().items()
    ]
    docs += [
        (100, duplicate_text, "ka"),
        (100, duplicate_text, "ka"),
        (None, duplicate_text),
        (None, None),
        (None, None),
    ]
    docs += [
        (101, make_sentence("first", 40), "ka"),
        (101, make_sentence("second", 40), "ka"),
    ]
    page = (1, "https://example.com/a", "<nav>Menu</nav><p>Text &amp; more")
    pages = [
        page,
        page,
        (None, None, "<p>Lost"),
        (2, "https://example.com/b", None),
        (3, "", ""),
    ]
    pages.append((4, "no url", "<div>" * 20_000 + "<p>" + "word " * 50_000))
    item = (0, make_sentence("item", 30))
    return {
        "documents": docs,
        "pages": pages,
        "labels": [
            (-2, None, 1),
            (None, 1, 1),
            (7, 1, None),
            (8, 1, 1),
            (8, 1, 0),
            (999, 0, 1),
        ],
        "benchmark": [
            item,
            item,
            (None, item[1]),
            (1, None),
            (2, ""),
            (3, "two words"),
        ],
        "embeddings": edge_case_vectors(),
        "conversations": edge_case_turns(),
    }
