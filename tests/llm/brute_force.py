"""Pure-Python reference implementations of the corpus plans."""

import hashlib
import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from feedweir.llm.plans import load_word_vocabulary
from tests.brute_force.archive import group_by

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_ngrams(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def _make_shingles(words: list[str], size: int) -> set[tuple]:
    return set(make_ngrams(words, min(size, len(words)))) if words else set()


def benchmark_contamination(corpus):
    item_ids_by_ngram = defaultdict(set)
    for item in corpus.table("benchmark"):
        for ngram in _make_shingles(
            re.findall(_NORMALIZED_WORD_PATTERN, lower(item["text"])), 10
        ):
            item_ids_by_ngram[ngram].add(str(item["item_id"]))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc in corpus.table("documents"):
        words = re.findall(_NORMALIZED_WORD_PATTERN, lower(doc["text"]))
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(make_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        yield {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "n_items": len(item_ids),
            "items_sha256": sha256(",".join(sorted(item_ids))),
            "contaminated": bool(hit_positions),
        }


def repeated_passages(corpus):
    seen_ngrams = set()
    for doc in sorted(corpus.table("documents"), key=lambda doc: doc["doc_id"]):
        words, removed_positions = re.findall(_WORD_PATTERN, doc["text"] or ""), set()
        for start, ngram in enumerate(map(" ".join, make_ngrams(words, 20))):
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + 20))
            seen_ngrams.add(ngram)
        retained_words = (
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "kept_sha256": sha256(" ".join(retained_words)),
        }


def document_quality(corpus):
    for doc in corpus.table("documents"):
        text = doc["text"] or ""
        words = re.findall(_WORD_PATTERN, text)
        lines = [line for line in text.split("\n") if re.search(_WORD_PATTERN, line)]
        counts = Counter(make_ngrams(words, 8))
        starts = (
            start
            for start, ngram in enumerate(make_ngrams(words, 8))
            if counts[ngram] > 1
        )
        n_repeat_words = len(
            {start + offset for start in starts for offset in range(8)}
        )
        yield {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeat_words,
            "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
        }


def near_duplicates(corpus, percent: int = 85):
    docs = corpus.table("documents")
    words_by_doc = {
        doc["doc_id"]: re.findall(_WORD_PATTERN, lower(doc["text"])) for doc in docs
    }
    shingles_by_doc = {
        doc_id: set(map(" ".join, _make_shingles(words, 5)))
        for doc_id, words in words_by_doc.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles_by_doc.items(), 2
    ):
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right)) > 0:
            intersection_size = len(left & right)
            if 100 * intersection_size >= percent * (
                len(left) + len(right) - intersection_size
            ):
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    for doc_id, shingles in shingles_by_doc.items():
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min(components[doc_id]),
            "kept": doc_id == min(components[doc_id]),
        }


def url_verdicts(corpus):
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/"]
    for page in corpus.table("pages"):
        host_and_path = re.split("[?#]", (page["url"] or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        matching_rules = [
            rule
            for rule in rules
            for rule_host, _, rule_path in [rule.partition("/")]
            if f".{lower(host)}".endswith(f".{rule_host}")
            and slash
            and path.startswith(rule_path)
        ]
        yield {
            "page_id": page["page_id"],
            "host": lower(host),
            "path": slash + path,
            "rule": max(matching_rules, key=len, default=None),
        }


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(float(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 16 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def personal_data(corpus):
    for doc in corpus.table("documents"):
        spans = find_pii_spans(doc["text"])
        counts = Counter(pii_type for pii_type, _, _ in spans)
        yield {
            "doc_id": doc["doc_id"],
            **{f"n_{pii_type}": counts[pii_type] for pii_type in _PII_DETECTORS},
            "base_sha256": sha256(
                ",".join(f"{pii_type}:{start}:{end}" for pii_type, start, end in spans)
            ),
        }


def tokenize_docs(docs: list[dict]) -> dict[int, list[int]]:
    """Tokenize each document's full text and return its token IDs followed by the EOS ID."""
    texts = [doc["text"] or "" for doc in docs]
    encodings = (
        load_word_vocabulary().tokenizer().encode_batch(texts, add_special_tokens=False)
    )
    return {doc["doc_id"]: [*encoding.ids, 1] for doc, encoding in zip(docs, encodings)}


def assert_packed(chunks: list[dict], docs: list[dict]) -> float:
    """Assert that each token is packed once and sequences have no gaps; return the padding ratio."""
    token_ids = tokenize_docs(docs)
    chunks_by_doc = group_by(
        sorted(chunks, key=lambda row: row["start"]), lambda row: row["doc_id"]
    )
    assert chunks_by_doc.keys() == token_ids.keys()
    for doc_id, group in chunks_by_doc.items():
        start = 0
        for chunk in group:
            chunk_tokens = np.array(
                token_ids[doc_id][start : start + chunk["length"]], "<u4"
            )
            assert (chunk["start"], chunk["doc_tokens"]) == (
                start,
                len(token_ids[doc_id]),
            )
            assert chunk["ids_crc32"] == zlib.crc32(chunk_tokens)
            start += chunk["length"]
        assert start == len(token_ids[doc_id])
    sorted_chunks = sorted(chunks, key=lambda row: row["offset"])
    sequences = group_by(sorted_chunks, lambda row: row["sequence_id"])
    for group in sequences.values():
        ends = list(itertools.accumulate(chunk["length"] for chunk in group))
        assert [chunk["offset"] for chunk in group] == [0, *ends[:-1]] and ends[
            -1
        ] <= 2048
    return 1 - sum(map(len, token_ids.values())) / (2048 * len(sequences))
