"""Builders for small test corpora. All text, including the toxic samples, is synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import write_table
from ticklake.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from ticklake.operators.frames import create_small_df

SYLLABLES = {
    "north": "th er on an ing ed st wh ly ea".split(),
    "south": "ción es ra os ña ll ue do ie rr".split(),
    "east": "ка но ли ст ов пр ый ж де я".split(),
}
VOCABULARIES = {
    language: [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(syllables, repeat=size)
    ]
    for language, syllables in SYLLABLES.items()
}
TOXIC_WORDS = {
    "north": ["idiot", "scum"],
    "south": ["zorgado", "zorgada"],
    "east": ["бзык", "бзыков"],
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    """id label score predicted lang_pred kept component_id weight size rate copy_no
    shuffle_key contaminated item_id seed words n_tokens over_limit host path rule verdict address
    token digest payload original copies vector target rows""".split()
)


def words(chance: random.Random, count: int, language: str = "north") -> list[str]:
    """Sample words from a Zipf-like frequency distribution."""
    vocabulary = VOCABULARIES[language]
    return [
        vocabulary[int(len(vocabulary) ** chance.random()) - 1] for _ in range(count)
    ]


def prose(chance: random.Random, count: int, language: str = "north") -> str:
    return " ".join(words(chance, count, language)).capitalize() + "."


def junk(chance: random.Random, count: int, language: str = "north") -> str:
    tokens = words(chance, count, language)
    return chance.choice(
        [
            " ".join(f"{word.upper()}!!" for word in tokens),
            " | ".join(tokens),
            " ".join(word + 3 * chance.choice("#$%") for word in tokens),
            " ".join(word for word in tokens[:4] for _ in range(count // 4)),
        ]
    )


def abuse(chance: random.Random, count: int, language: str = "north") -> str:
    tokens = words(chance, count, language) + chance.choices(TOXIC_WORDS[language], k=2)
    return " ".join(chance.sample(tokens, len(tokens)))


def mutate_text(
    chance: random.Random, tokens: Sequence[str], n_substitutions: int
) -> str:
    mutated = list(tokens)
    for index in chance.sample(range(len(mutated)), n_substitutions):
        mutated[index] = f"x{chance.getrandbits(30)}"
    return " ".join(mutated)


def make_document(doc_id: int | None, text: str | None, **fields) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "source": "web",
        "n_chars": n_chars,
        **fields,
    }


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None | dict]
) -> DataFrame:
    """Create a documents DataFrame. Texts get their index as `doc_id`; dicts are used as is."""
    rows = (
        row if isinstance(row, dict) else make_document(i, row)
        for i, row in enumerate(texts)
    )
    return create_small_df(spark, rows, DOCUMENTS.schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write all corpus tables with duplicate, junk, toxic, leaked, null, empty and long texts."""
    rng = random.Random(5)
    benchmark_texts = [prose(rng, 30) for _ in range(5)] + [None, "", "Too short."]
    documents, labels = [], []
    for doc_id in range(400):
        language = rng.choice(list(SYLLABLES))
        generate = rng.choices([prose, junk, abuse], [4, 1, 1])[0]
        source = rng.choice(["web", "web", "web", "books", None])
        text = generate(rng, 80, language)
        documents.append(make_document(doc_id, text, lang=language, source=source))
        labels.append(
            {
                "doc_id": doc_id,
                "quality": +(generate != junk),
                "toxic": +(generate == abuse),
            }
        )
    base_words = words(rng, 200)
    edge_cases = [
        None,
        "",
        " \n",
        "123 !!",
        "one",
        "ONE",
        "one two",
        prose(rng, 50_000),
    ]
    edge_cases += [
        mutate_text(rng, base_words, n_substitutions)
        for n_substitutions in (0, 0, 1, 2, 40)
    ]
    edge_cases += [f"{prose(rng, 50)} {benchmark_texts[2]} {prose(rng, 50)}"]
    documents += [
        make_document(doc_id, text)
        for doc_id, text in enumerate(edge_cases, start=1000)
    ]

    page = f"<p>{prose(rng, 60, 'east')}</p>"
    urls = [
        None,
        "",
        "example.net/en/",
        "HTTP://A.Example.NET/en/1",
        "x://a.net",
        "x://a.net/EN/",
    ]
    urls += [
        "x://casino.org/fr/?q",
        "x://b.org/?Casino#x",
        "x://notexample.com/de/",
        "x://net:1/",
    ]
    bodies = [
        page,
        None,
        "",
        page,
        "é" * 50,
        "é" * 50,
        "a" * 99,
        "a" * 99,
        page + " ",
        page,
    ]
    vectors = [
        [1, 0],
        [1, 0],
        [3, 1],
        [0, 1],
        [0, 0],
        None,
        [1, None],
        [1, float("nan")],
        [1],
    ]
    tables = {
        DOCUMENTS: documents,
        LABELS: [*labels[:300], {"doc_id": 1000, "quality": None, "toxic": None}],
        BENCHMARK: [
            {"item_id": i, "text": text} for i, text in enumerate(benchmark_texts)
        ],
        PAGES: [
            {"page_id": 20 - i, "url": urls[i], "html": bodies[i]}
            for i in range(len(urls))
        ],
        EMBEDDINGS: [
            {"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)
        ],
    }
    for table, rows in tables.items():
        write_table(Path(table.path(str(data_dir))), rows, table.schema)
    return str(data_dir)
