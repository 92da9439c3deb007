"""Main text extraction from web pages, using a linear-chain CRF to label HTML leaf blocks.

A block's features are its ancestors' tags and names, whether it is inside the element with most of
the page's prose, and its own text length, link density and punctuation. Labelling blocks as a
sequence lets the model keep a short line between paragraphs and drop a long one between menus.
"""

import collections
import functools
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.llm import crf
from feedweir.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    Ancestry,
    Block,
    Box,
    extract_leaf_blocks,
)
from feedweir.llm.workers import ship_package

# Prior weights that suit most pages. Training starts from these and adjusts them only as far as the
# data requires, so features missing from the training set still contribute.
PRIOR_MODEL = crf.LinearChainCRF(
    {
        f"region={ARTICLE}": 6.0,
        f"region={FURNITURE}": -24.0,
        "region=outside": -10.0,
        "in=article": 4.0,
        "place=core": 3.0,
        "place=headline": 3.0,
        "place=margin": -4.0,
        "tag=p": 0.5,
        "tag=h1": 1.5,
        "links=2": -1.5,
        "links=3": -3.0,
        "links=4": -3.0,
        "sentence": 0.5,
        "copyright": -2.0,
    }
    | {f"words={bucket}": 0.5 * (bucket - 4) for bucket in range(1, 9)},
    ((0.5, -0.5), (-0.5, 0.5)),
)

_PLAIN_TAGS = frozenset("h1 h2 h3 h4 h5 h6 li p pre td".split())


@functools.lru_cache(maxsize=4096)
def _ancestry_features(ancestry: Ancestry, page_marks_article: bool) -> tuple[str, ...]:
    region = ancestry.region or ("outside" if page_marks_article else "unknown")
    return (
        f"tag={ancestry.tag}",
        f"region={region}",
        *(f"in={tag}" for tag in sorted(ancestry.tags - {"html", "body"})),
        *(f"named={name}" for name in sorted(ancestry.names)),
    )


def _text_features(block: Block) -> tuple[str, ...]:
    return (
        f"words={min((block.text.count(' ') + 1).bit_length(), 8)}",
        f"links={round(4 * block.link_share)}",
        "sentence" if block.text[-1] in ".!?…。" else "fragment",
        "copyright" if "©" in block.text else "no copyright",
    )


def _find_main_block_range(blocks: list[Block]) -> range:
    """Return the block index range of the element with the highest prose score.

    Prose in children has full weight and prose in grandchildren has half. The score is doubled for
    an element that starts with, or directly follows, an `h1` headline.
    """
    prose_scores = collections.Counter()
    for block in blocks:
        if block.ancestry.region != FURNITURE:
            weight = len(block.text) * (1 - block.link_share)
            parent = block.box.parent or block.box
            prose_scores[parent] += weight
            if parent.parent:
                prose_scores[parent.parent] += weight / 2

    def score_box(box: Box) -> float:
        opening_blocks = blocks[max(box.first - 1, 0) : box.first + 1]
        return prose_scores[box] * (
            2 if any(block.ancestry.tag == "h1" for block in opening_blocks) else 1
        )

    best_box = max(prose_scores, key=score_box, default=None)
    return (
        range(best_box.first, min(best_box.end, len(blocks))) if best_box else range(0)
    )


def _extract_features(blocks: list[Block]) -> list[tuple[str, ...]]:
    page_marks_article = any(block.ancestry.region == ARTICLE for block in blocks)
    main_range = _find_main_block_range(blocks)

    def get_position_feature(index: int, block: Block) -> str:
        if index + 1 == main_range.start and block.ancestry.tag in ("h1", "h2"):
            return "place=headline"
        return "place=core" if index in main_range else "place=margin"

    return [
        (
            get_position_feature(index, block),
            *_ancestry_features(block.ancestry, page_marks_article),
            *_text_features(block),
        )
        for index, block in enumerate(blocks)
    ]


def _strip_markup_hints(block: Block) -> Block:
    tag = block.ancestry.tag if block.ancestry.tag in _PLAIN_TAGS else "div"
    return block._replace(ancestry=Ancestry(tag, frozenset({"div", tag})))


def _parse_pages(html: pa.Array) -> Iterator[list[Block]]:
    for page in html.cast(pa.large_binary()).fill_null(b""):
        yield extract_leaf_blocks(page.as_py().decode(errors="replace"))


def sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to `max_pages` distinct rows deterministically by the hash of `html`."""
    hash_bucket = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1)))
    candidates = pages.filter(
        F.col("html").isNotNull() & (hash_bucket < 4 * max_pages)
    ).distinct()
    return candidates.orderBy(hash_bucket, *pages.columns).limit(max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive `html, main_text` weak labels from article markup; `main_text` is null without it."""

    @F.arrow_udf("string")
    def extract_marked_text(html: pa.Array) -> pa.Array:
        articles = (
            [block.text for block in blocks if block.ancestry.region == ARTICLE]
            for blocks in _parse_pages(html)
        )
        return pa.array(
            ["\n".join(article) or None for article in articles], pa.string()
        )

    ship_package(pages.sparkSession)
    return pages.select(
        "html", extract_marked_text(F.col("html").cast("string")).alias("main_text")
    )


def _label_blocks(blocks: list[Block], main_text: str) -> list[bool]:
    """Label the blocks that make up `main_text`, choosing among duplicates by prior score."""
    scores = [
        sum(PRIOR_MODEL.weights.get(name, 0) for name in features)
        for features in _extract_features(blocks)
    ]
    remaining_counts = collections.Counter(
        " ".join(line.split()) for line in main_text.split("\n")
    )
    labels = [False] * len(blocks)
    for index in sorted(range(len(blocks)), key=lambda index: -scores[index]):
        labels[index] = remaining_counts[blocks[index].text] > 0
        remaining_counts[blocks[index].text] -= 1
    return labels


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 300
) -> crf.LinearChainCRF:
    """Fit the model on up to `max_pages` rows of `html` and `main_text` (one block per line).

    The training data is augmented with a copy of each page stripped of semantic tags and names, so
    the model generalises to pages without them. Rows containing nulls are ignored; if no rows
    remain, the result is `PRIOR_MODEL`.
    """
    sequences = []
    non_null_pages = labelled_pages.select("html", "main_text").dropna()
    for html, main_text in sample_pages(non_null_pages, max_pages).collect():
        blocks = extract_leaf_blocks(html)
        labels = _label_blocks(blocks, main_text)
        for variant in (blocks, [_strip_markup_hints(block) for block in blocks]):
            sequences.append(list(zip(_extract_features(variant), labels)))
    return crf.train(sequences, PRIOR_MODEL)


def extract_main_text(pages: DataFrame, model: crf.LinearChainCRF) -> DataFrame:
    """Add `text`, the blocks of `html` that the model classifies as main text, and `n_chars`.

    Blocks keep their order and are joined with `\\n`. Pages are parsed in full, even if long, deeply
    nested or malformed; a null page, or one without an article, produces an empty text. Rows are
    processed independently without a shuffle, so null and duplicate ids have no effect. Empty input
    produces empty output.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        articles = (
            itertools.compress(blocks, model.decode(_extract_features(blocks)))
            for blocks in _parse_pages(html)
        )
        texts = ["\n".join(block.text for block in article) for article in articles]
        return pa.array(texts, pa.string())

    ship_package(pages.sparkSession)
    extracted = pages.withColumn("text", extract(F.col("html").cast("string")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
