"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tinetrack.sources.records import from_records

_SYLLABLES = (
    "ba de fi go hu ka le mi no pu ra se ti vo wu an er in or ch st ño ré ßa".split()
)

# All column names that the operators create themselves, plus two that require quoting.
COLLIDING_COLUMN_NAMES = """
    bucket cell class_id contaminated copies count digest first hash head ids keep kept_text key
    label leaks length licence licences log_weight n n_links n_shingles n_tokens offset part place
    predicted quality removed_chars removed_sentences root row row_key salt score secrets set
    sequence_id shard signature sketch span spans start tie token toxic vertex words a.b c`d
""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = []
    while words:
        size = rng.randint(5, 12)
        sentences.append(" ".join(words[-size:]).capitalize() + ".")
        del words[-size:]
    return " ".join(sentences)


def replace_words(text: str, count: int, seed: object) -> str:
    """Return ``text`` with ``count`` of its words replaced by random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence, ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame, with sequential ids from 0 unless ``ids`` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return from_records(spark, rows, {"doc_id": "bigint", "text": "string"}).coalesce(3)


LONG_TEXT = generate_text("long", 120_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "?!"),
    (5, "One"),
    (
        6,
        "İstanbul ΟΔΥΣΣΕΥΣ 日本語のテキスト。 🙂 e\u0301 J\u030c \x00 \ufeff a\u00a0b\u2028c",
    ),
    (7, generate_text("twice", 60)),
    (7, generate_text("twice", 60)),
    (8, generate_text("same id", 40)),
    (8, generate_text("other text", 40)),
    (None, generate_text("no id", 50)),
    (None, None),
    (-(2**63), "z" * 100_000),
    (2**63 - 1, LONG_TEXT),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Load :data:`EDGE_CASE_ROWS` with a null ``n_chars`` and a string column per colliding name."""
    ids, texts = zip(*EDGE_CASE_ROWS)
    extra_columns = [F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return documents(spark, texts, ids).select(
        "*", F.expr("bigint(NULL) AS n_chars"), *extra_columns
    )


def assert_only_adds_columns(result: DataFrame, *added: str) -> None:
    """Assert that ``result`` has the :func:`create_edge_case_documents` columns plus ``added``."""
    assert sorted(result.columns) == sorted(
        {"doc_id", "text", "n_chars", *COLLIDING_COLUMN_NAMES, *added}
    )
    dtypes = dict(result.dtypes)
    assert all(
        dtypes[name] == "string" for name in COLLIDING_COLUMN_NAMES if name not in added
    )


def shingles(text: str | None, n: int = 5) -> frozenset[tuple[str, ...]]:
    """Return the word shingles of ``text`` (pure-Python reference implementation)."""
    words = (text or "").lower().split()
    count = max(len(words) - n + 1, min(len(words), 1))
    return frozenset(tuple(words[start : start + n]) for start in range(count))


def jaccard(a: frozenset, b: frozenset) -> float:
    """Return the exact Jaccard similarity of two sets, or 1 if both are empty."""
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size) if a or b else 1.0
