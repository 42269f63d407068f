"""Encoding batches of texts with a vocabulary of the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridelake.llm.common.ragged import Ragged
from ridelake.llm.common.words import WHITE_SPACE
from ridelake.llm.tokens.fragments import FragmentEncoder

_TRAILING_PUNCTUATION = ".,;:!?#$%&*"


def encode_documents(
    texts: pa.Array, definition: str, end_id: int, special_as_text: bool = False
) -> Ragged:
    """The ids of each text, followed by ``end_id``. A null text is empty.

    ``definition`` is the content of a tokenizer's JSON file. With ``special_as_text``, a text that
    spells out a special token does not yield that token's id.
    """
    tokens = _get_encoder(definition, special_as_text).encode(Ragged.of_texts(texts))
    values = np.insert(tokens.values, tokens.offsets[1:], end_id)
    return Ragged(values, tokens.offsets + np.arange(len(tokens.offsets)))


@lru_cache(maxsize=1)
def _get_encoder(definition: str, special_as_text: bool) -> FragmentEncoder:
    """One per Python worker, so that later tasks profit from the fragments of earlier ones."""
    # A task has one core; the library would start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    has_plain_words = _supports_ascii_fast_path(tokenizer)
    merge = tokenizer.model.tokenize

    def encode_new(fragments: list[str]) -> Iterator[list[int]]:
        for fragment in fragments:
            word = fragment.removeprefix(" ")
            if has_plain_words and word.isascii() and word.isalpha():
                yield [token.id for token in merge(word.lower())]
            else:
                yield _ids(tokenizer, fragment)

    return FragmentEncoder(_joinable_bytes(tokenizer), encode_new)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _supports_ascii_fast_path(tokenizer: Tokenizer) -> bool:
    """Whether a word of ASCII letters reaches the model whole, and merely in lower case.

    Such words can be given to the model directly, which takes a quarter of the time.
    """
    word = string.ascii_letters + string.ascii_lowercase
    merged = [token.id for token in tokenizer.model.tokenize(word.lower())]
    is_same = merged == _ids(tokenizer, word) == _ids(tokenizer, f" {word}")
    return is_same and not any(
        token.strip().isalpha() for token in _added_tokens(tokenizer)
    )


def _joinable_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Texts are cut where the tokenizer itself ends a word: at white space and closing marks.

    That holds for tokenizers that drop white space. Any other is given whole texts.
    """
    ids = partial(_ids, tokenizer)
    added = "".join(_added_tokens(tokenizer))
    may_join = np.ones((256, 256), bool)
    spaces = WHITE_SPACE.decode()
    if any(
        space in added or ids(f"a{space}b{space}") != ids("a") + ids("b")
        for space in spaces
    ):
        return may_join
    # A blank stays with the word after it, which halves the number of fragments.
    may_join[list(WHITE_SPACE[1:]), :] = may_join[:, list(WHITE_SPACE)] = False
    for mark in set(_TRAILING_PUNCTUATION) - set(added):
        for letter in string.ascii_letters:
            may_join[ord(letter), ord(mark)] = ids(letter + mark) != ids(letter) + ids(
                mark
            )
    return may_join
