import pytest
from tokenizers import Tokenizer

from tallyrisk.llm.corpus import TOKENIZER_FILE
from tallyrisk.llm.tokens import Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document,
    generate_prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    """Synthetic edge-case corpus with nulls in every column, duplicate rows and duplicate ids."""
    documents = [
        make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [
        make_document(100 + seed, f"{generate_prose(60, seed)}\n  Sign up today\r\n")
        for seed in range(10, 16)
    ]
    documents += [
        documents[10],
        make_document(10, generate_prose(70, 3), None),
        make_document(None, generate_prose(70, 4)),
        (None,) * 5,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        documents=documents,
        labels=[
            (10, 1, 0),
            (10, 1, 0),
            (12, 1, None),
            (5, 0, 0),
            (3, None, 1),
            (None, 1, 0),
        ],
        pages=[
            (1, "https://example.org/", "<p>Text"),
            (1, "https://example.org/", "<p>Text"),
            (None, None, None),
        ],
        benchmark=[
            (10, generate_prose(20, 1)),
            (9, generate_prose(30, 1)),
            (9, "two words"),
            (3, None),
            (None, "one"),
        ],
        conversations=[
            (1, 0, "user", "Hi"),
            (1, 0, "user", "Hi"),
            (1, None, None, None),
            (None, 0, "user", ""),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))
