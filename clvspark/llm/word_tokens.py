"""Encoding with a byte-level BPE tokenizer that keeps words apart.

The tokenizer never joins text across white space, so texts are cut there and
each distinct word is encoded once and remembered.  Words of Latin letters with
ASCII punctuation after them go straight to the BPE model, letters and
punctuation apart, as the tokenizer's own rules split them; every other word
goes through the whole tokenizer.
"""

from __future__ import annotations

import functools
import re
import sys
from array import array
from collections.abc import Callable

#: Words remembered by a worker before it starts afresh.
REMEMBERED = 500_000
#: Lower case is a matter of single letters up to U+024F, but for U+0130.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]*)([!-&(-/:-@\[-^`{-~]*)")


@functools.cache
def word_encoder(tokenizer_file: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian 32-bit numbers."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    model, as_bytes = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    known: dict[str, bytes] = {"": b""}

    def packed(ids: list[int]) -> bytes:
        numbers = array("I", ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return numbers.tobytes()

    def run(text: str) -> bytes:
        """One run of letters or of punctuation."""
        if (ids := known.get(text)) is None:
            letters = text if text.isascii() else as_bytes.pre_tokenize_str(text)[0][0]
            ids = known[text] = packed([t.id for t in model.tokenize(letters)])
        return ids

    def learn(word: str) -> None:
        if plain := _PLAIN.fullmatch(word):
            known[word] = run(plain[1].lower()) + run(plain[2])
        else:
            known[word] = packed(tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = b""
        parts = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        for word in set().union(*parts).difference(known):
            learn(word)
        return [b"".join(map(known.__getitem__, part)) for part in parts]

    return encode
