"""Shared corpus fixtures."""

import pytest

from tests.brute_force.archive import Archive
from tests.helpers import get_sample_dataset
from tests.llm.corpora import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), make_edge_case_corpus())


@pytest.fixture(scope="session", params=["awkward", "sf0.01"])
def corpus(request, awkward_corpus_dir):
    is_edge_case = request.param == "awkward"
    return Archive(
        awkward_corpus_dir if is_edge_case else get_sample_dataset(request.param)
    )
