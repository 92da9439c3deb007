"""Tests for boilerplate line detection and removal. All names and notices are synthetic."""

import itertools

import pytest

from feedweir.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from tests.helpers import capture_plan_metrics, collect_tuples
from tests.llm.corpora import make_documents_df, generate_text

NAMES = "Ana Bo Cyril Dana Edu Femi".split()
BODIES = [
    f"{generate_text(name, 40)}\n\n{i} {7 * i} 3.5\nIt was {name} {name[::-1]}"
    for i, name in enumerate(NAMES)
]
PAGES = [
    f"Page {i} of 9{i}\n{body}\n"
    f"Posted by {name} on 2024-01-0{i} in  News\nShare this"
    for i, (name, body) in enumerate(zip(NAMES, BODIES))
]
DUPLICATE_TEXTS = [generate_text("copied", 50)] * 6
REPEATED_LINE_TEXTS = ["la la la\n" * 6]


@pytest.fixture
def docs(spark):
    return make_documents_df(spark, PAGES + DUPLICATE_TEXTS + REPEATED_LINE_TEXTS)


def test_replaces_variable_fields_with_wildcards(docs):
    assert collect_tuples(find_recurring_templates(docs)) == [
        ("Page <*> of <*>", 6),
        ("Posted by <*> on <*> in News", 6),
        ("Share this", 6),
    ]


def test_drops_templates_but_preserves_prose_tables_duplicates_and_repeated_lines(docs):
    expected = [(body, 3) for body in BODIES] + [
        (text, 0) for text in DUPLICATE_TEXTS + REPEATED_LINE_TEXTS
    ]
    cleaned_rows = collect_tuples(
        drop_template_lines(docs), "doc_id", "text", "n_dropped"
    )
    assert [row[1:] for row in cleaned_rows] == expected


def test_keep_first_preserves_first_document_and_its_duplicates(spark):
    rows = [(None, PAGES[1]), *enumerate(PAGES), (9, PAGES[0])]
    cleaned_df = drop_template_lines(make_documents_df(spark, rows), keep_first=True)
    unchanged_df = cleaned_df.filter("n_dropped = 0")
    assert collect_tuples(unchanged_df, "doc_id", "text") == [
        (0, PAGES[0]),
        (9, PAGES[0]),
    ]


def test_drops_template_lines_from_long_log_and_preserves_order(spark):
    prose_lines = [
        generate_text(f"remark{i}", 12).replace("\n", " ") for i in range(20)
    ]
    lines = []
    for i, prose_line in enumerate(prose_lines):
        lines += [
            *(f"Page {page} of {i}" for page in range(5000)),
            "Share this",
            prose_line,
            "",
        ]
    cleaned_df = drop_template_lines(
        make_documents_df(spark, ["\n".join(lines), *PAGES])
    ).filter("doc_id = 0")
    assert collect_tuples(cleaned_df, "text", "n_lines", "n_dropped") == [
        ("\n\n".join(prose_lines) + "\n", 100_060, 100_020)
    ]


def test_frequent_line_does_not_mask_other_templates_in_same_leaf(spark):
    lines = [
        f"Posted by {name} on 2024-01-0{day} in News" for day, name in enumerate(NAMES)
    ]
    lines += ["Posted by the editors of this site"] * 50 + [
        "Posted by mistake and soon taken down"
    ]
    docs_df = make_documents_df(spark, [f"{line}\n{i}" for i, line in enumerate(lines)])
    assert collect_tuples(drop_template_lines(docs_df), "doc_id", "text") == [
        *((i, str(i)) for i in range(56)),
        (56, f"{lines[56]}\n56"),
    ]


def test_distinguishes_log_templates_with_same_leaf_and_field_values(spark):
    messages = [
        "{} opened a new session",
        "{} closed the old window",
        "{} sent one short note",
        "{} lost all unsaved work",
        "{} asked for more time",
        "{} left without any warning",
        "took 1{0} 2{0} 3{0} 4{0}",
    ]
    logs = [
        "\n".join(
            f"2024-01-0{day} 10:0{day} {message.format(name)}" for message in messages
        )
        for day, name in enumerate(NAMES[:5])
    ]
    templates = [message.format("<*>") for message in messages[:6]] + [
        "took <*> <*> <*> <*>"
    ]
    assert collect_tuples(
        find_recurring_templates(make_documents_df(spark, logs))
    ) == sorted((f"<*> <*> {template}", 5) for template in templates)


def test_prose_in_same_leaf_is_not_shuffled_per_token(spark, monkeypatch):
    words = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=4)]
    lines = [" ".join(["In", "the", *words[start::20]]) for start in range(20)]
    shuffle_record_counts = capture_plan_metrics(
        monkeypatch, "Exchange", "shuffleRecordsWritten"
    )
    cleaned_df = drop_template_lines(make_documents_df(spark, lines))
    assert collect_tuples(cleaned_df, "doc_id", "text") == list(enumerate(lines))
    assert 0 < sum(shuffle_record_counts) < len(words) / 10


@pytest.mark.parametrize("task_tokens", [1, 100])
def test_leaves_exceeding_task_token_limit_produce_same_templates(spark, task_tokens):
    messages = ["opened a new session", "closed the old window", "sent one short note"]
    lines = [
        f"2024-01-01 10:00 {name} {message}" for name in NAMES for message in messages
    ]
    lines += [
        "2024-01-01 10:00 all is well so far",
        "Posted by the editors of this site",
    ] * 50
    docs_df = make_documents_df(
        spark, PAGES + [f"{line}\n{i}" for i, line in enumerate(lines)]
    )
    assert collect_tuples(
        find_recurring_templates(docs_df, TemplateTree(task_tokens=task_tokens))
    ) == [
        *((f"<*> <*> <*> {message}", 6) for message in sorted(messages)),
        ("<*> <*> all is well so far", 50),
        ("Page <*> of <*>", 6),
        ("Posted by <*> on <*> in News", 6),
        ("Posted by the editors of this site", 50),
        ("Share this", 6),
    ]
