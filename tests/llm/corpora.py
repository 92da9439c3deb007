"""Small test corpora. All texts, addresses, numbers and pages are synthetic."""

import itertools
import random
from pathlib import Path

from tests.helpers import make_df, write_parquet

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
}
TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}

_SYLLABLES = "ka lo mi ne su ta ri vo pe dä".split()
_VOCABULARY = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]
_CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)


def generate_words(seed, n_words: int) -> list[str]:
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words
    )


def generate_text(seed, n_words: int, words_per_line: int = 15) -> str:
    words = generate_words(seed, n_words)
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices("qwxyz", k=9))
    return " ".join(words)


def add_caps_and_exclamations(text: str) -> str:
    return " ".join(word.upper() + "!!" for word in text.split())


def make_documents_df(spark, texts):
    """Create a DataFrame from `(doc_id, text)` pairs, or from texts with IDs assigned from 0."""
    rows = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
    return make_df(spark, rows, TEXT_SCHEMA)


BENCHMARK_QUESTION = (
    "Which of the eleven ferries left Östhamn first, and at what o'clock did it return?"
)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_QUESTION),
    (10, BENCHMARK_QUESTION + " Nobody knows."),
    (3, "Zebra crossing"),
    (4, generate_text("item", 40)),
    (5, None),
    (6, "?!"),
]
PII_TEXTS = [
    "🌿 write to a.b+c@mail.example.org, or x@y.example+z@w.example. Not to a@b or @c.example",
    "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 0001.00.255.0199 1.2.3 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111  7, 41111111111111111111",
    "+1 (555) 555-0100 +12345 +49 30.555.0100.) +4111 1111 1111 1111 ++1234567890123456",
    "+1 10.20.30.40@mail.example",
    "7" * 20_000 + " " + "1 " * 20_000 + "a@" + "b." * 5_000 + "c",
]


def _make_texts() -> list[str | None]:
    original = generate_text("original", 300)
    passage = generate_text("passage", 60)
    return [
        *(generate_text(i, 40 + 13 * i) for i in range(40)),
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one",
        "one two\u00a0three Ä",
        "one two\u00a0three ä",
        "a\x00b <|endoftext|> 字字字 e\u0301 İ",
        generate_text("long", 30_000),
        *[original] * 3,
        original.replace("ka", "KA").replace("\n", " \t"),
        *(replace_random_words(original, i, 1 + i % 8) for i in range(60)),
        *(
            f"{generate_text(f'a{i}', 30)}\n{passage}\r\n\n{generate_text(f'b{i}', i)}"
            for i in range(6)
        ),
        "spam " * 50 + "and eggs",
        "\n".join(
            ["same line", "", " ", "same line", "", "same line\r", "# * | <b>"] * 3
        ),
        *(add_caps_and_exclamations(generate_text(f"junk{i}", 200)) for i in range(8)),
        f"{generate_text('c', 30)} «{BENCHMARK_QUESTION.replace('ferries', 'FERRIES,')}» {generate_text('d', 30)}",
        f"{generate_text('e', 30)} zebra-crossing",
        f"{generate_text('f', 30)} zebra crossings "
        + " ".join(BENCHMARK_QUESTION.split()[:9]),
        generate_text("item", 40) * 2,
        *PII_TEXTS,
    ]


URLS = [
    None,
    "",
    "example.com/en/1",
    "https://example.com",
    "https://example.com?x=/en/",
    "https://Shop.EXAMPLE.com/en/a?b#c",
    "https://www.example.com/en/",
    "https://m.www.example.com/en/x",
    "https://notexample.com/en/",
    "https://example.com/EN/",
    "https://example.com:8080/en/",
    "https://ÄB.example.net/es/?next=http://other.example/",
    "x://net/fr/\n1",
    "https://example.net/de/#/fr/",
    "https://long.example.org/" + "/".join(generate_words("url", 3_000)),
]


def make_page(seed, n_paragraphs: int = 4) -> tuple[str, str]:
    """Return an HTML page with semantic markup and its expected article text."""
    lines = [
        " ".join(generate_words(f"title{seed}", 5)),
        *generate_text(seed, 30 * n_paragraphs, 30).split("\n"),
    ]
    menu = "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_words(f"menu{seed}", 5)
    )
    body = "".join(f"<p>{line}" for line in lines[1:])
    html = (
        f"<html><head><title>Title</title></head><body><nav><ul>{menu}</ul></nav>"
        f"<article><h1>{lines[0]}</h1>{body}</article><footer>&copy; Example</footer>"
    )
    return html, "\n".join(lines)


def make_edge_case_corpus() -> dict[str, list]:
    texts = _make_texts()
    return {
        "documents": [
            (7 * i % 1009 - 20, text, None if i % 2 else "web", len(text or ""))
            for i, text in enumerate(texts)
        ],
        "pages": [
            (i, url, make_page(i)[0] if i else None) for i, url in enumerate(URLS)
        ],
        "benchmark": BENCHMARK_ITEMS,
        "labels": [*((7 * i - 20, 1) for i in range(30)), (None, 1), (5000, None)],
    }


def write_corpus(output_dir: Path, tables: dict[str, list]) -> str:
    """Write a corpus as Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)
