"""What tokenizer ids stand for, and where texts can be cut without changing their tokens."""

from __future__ import annotations

import os
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Unicode's white space, as the inside of a character class.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer.

    Such vocabularies write every byte as one visible character: printable
    Latin-1 ones as themselves, the others as the characters from U+0100 on.
    """
    shown = [chr(b) for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [chr(b) for b in range(256) if chr(b) not in shown]
    value = {c: ord(c) for c in shown} | {chr(256 + n): ord(c) for n, c in enumerate(hidden)}
    found = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        found[i] = special[i] if i in special else bytes(value[c] for c in token)
    return found
