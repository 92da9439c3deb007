"""Test redaction of PII and correlated terms. All names, addresses and numbers are synthetic."""

import random

from feedweir.llm.identifiers import IDENTIFIERS, EntityKind
from feedweir.llm.sanitisation import TERM_KIND, RedactionPolicy, sanitise
from tests.llm.brute_force import find_pii_spans
from tests.llm.corpora import make_documents_df, generate_text


def sanitise_texts(spark, texts, policy=RedactionPolicy()):
    return sanitise(make_documents_df(spark, texts), policy).orderBy("doc_id").collect()


def test_redacts_terms_by_disclosure_risk(spark):
    days = ["Monday", "Tuesday", "Friday", "Sunday"]
    email_texts = [
        f"On {day} ask Zorvath of Quillby at z@mail.example. ZORVATH!" for day in days
    ]
    illness_texts = [f"{day}: the wobblitis ward got brintamol" for day in days]
    duplicate_texts = ["Call Imreth on +1 555 555 0100"] * 4
    background_texts = ["Quillby is small", "We saw Quillby"] + [
        f"On a day we ask of the ward at {generate_text(seed, 9)} got"
        for seed in range(200)
    ]
    policy = RedactionPolicy((*IDENTIFIERS, EntityKind("illness", "wobblitis")))
    rows = sanitise_texts(
        spark, email_texts + illness_texts + duplicate_texts + background_texts, policy
    )
    assert [row.text for row in rows] == [
        *(f"On {day} ask [redacted] of [name] at [email]. [redacted]!" for day in days),
        *(f"{day}: the [illness] ward got [redacted]" for day in days),
        *["Call Imreth on [phone]"] * 4,
        *background_texts,
    ]
    detected_spans = [
        (span.kind, email_texts[0][span.start : span.end]) for span in rows[0].spans
    ]
    expected_terms = [(TERM_KIND, term) for term in ("Zorvath", "Quillby", "ZORVATH")]
    assert detected_spans == [("email", "z@mail.example"), *expected_terms]


def test_overlapping_spans_are_fully_redacted(spark):
    texts = [
        "🌿 +1 10.20.30.40@mail.example ü",
        "10.0.0.1",
        "a" * 300_000 + " @ 10.0.0.1",
    ]
    assert [row.text for row in sanitise_texts(spark, texts)] == [
        "🌿 [phone][email] ü",
        "[ip]",
        "a" * 300_000 + " @ [ip]",
    ]


def test_possessive_regexes_match_reference_implementation(spark):
    rng = random.Random(4)
    fragments = [
        *"a.+-@ (_🌿",
        ".",
        "0",
        "25",
        "256",
        "1.",
        "4111",
        "1111 ",
        "b.c",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    rows = sanitise_texts(spark, texts)
    detected_spans = [
        [span[:3] for span in row.spans if span.kind != TERM_KIND] for row in rows
    ]
    assert detected_spans == [find_pii_spans(text) for text in texts]
    assert {kind for spans in detected_spans for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redacts_all_names_in_contact_directory(spark):
    regions = ["north", "south", "west"]
    directories = [
        "\n".join(f"Agent{i} a{i}@mail.example {region}" for i in range(5000))
        for region in regions
    ]
    background_texts = [" ".join(regions)] * 50
    rows = sanitise_texts(spark, directories + background_texts)
    assert [row.text for row in rows] == [
        *("\n".join([f"[redacted] [email] {region}"] * 5000) for region in regions),
        *background_texts,
    ]


def test_redacts_name_regardless_of_distance_from_email(spark):
    filler = " ".join(["and so on"] * 20)
    pages = [f"By Zorvath {i} {filler} z@mail.example" for i in range(3)]
    background_texts = [f"By {i} {filler}" for i in range(30)]
    rows = sanitise_texts(spark, pages + background_texts)
    assert [row.text for row in rows] == [
        *(f"By [redacted] {i} {filler} [email]" for i in range(3)),
        *background_texts,
    ]


def test_repeated_signature_counts_once_per_distinct_text(spark):
    greeting = "with the very best wishes from all of us here"
    frequent_texts = [f"{i} {greeting} Imreth i@mail.example" for i in (0, 1, 2, 2, 2)]
    infrequent_texts = [f"{i} {greeting} Quillby 10.0.0.1" for i in (0, 1, 1)]
    background_texts = [f"{i} {greeting}" for i in range(30)]
    rows = sanitise_texts(spark, frequent_texts + infrequent_texts + background_texts)
    assert [row.text for row in rows] == [
        *(
            text.replace("Imreth i@mail.example", "[redacted] [email]")
            for text in frequent_texts
        ),
        *(text.replace("10.0.0.1", "[ip]") for text in infrequent_texts),
        *background_texts,
    ]
