"""Token ids of whole text columns, the ids that the ``tokenizers`` library gives.

White space never joins a token, so a text's ids are those of its words one
after the other and each distinct word of a block needs encoding once. Plain
words (Latin letters, then punctuation) of a vocabulary with word-end marks
are encoded by ``tiktoken`` from the same merges, which takes a tenth of the
time; every other word goes to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: Letters with one code point in NFC and a lower case of one code point, then ASCII punctuation but for the apostrophe.
PLAIN = r"^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<after>[!-&(-/:;=?@\[-`{}~|]*)$"
WORD_END, END = "</w>", b"\0"


def byte_letters() -> dict[str, int]:
    """The bytes that byte-level vocabularies write as other letters: printable ones as themselves, the rest from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenIds:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.fast, self.ids, self.ends = None, np.zeros(0, np.uint32), np.zeros(0, bool)
        if model.get("end_of_word_suffix") == WORD_END:
            self._take_merges(model)

    @staticmethod
    @cache
    def load(path: str) -> TokenIds:
        return TokenIds(path)

    def _take_merges(self, model: dict) -> None:
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token.removesuffix(WORD_END)) + END * token.endswith(WORD_END)

        ranks: dict[bytes, int] = {}
        single = [bytes([b]) for b in range(256)]
        merged = (as_bytes("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in model["merges"])
        for token in (*single, *(b + END for b in single), *merged):
            ranks.setdefault(token, len(ranks))
        self.ids = np.zeros(len(ranks), np.uint32)
        self.ends = np.zeros(len(ranks), bool)
        for token, i in model["vocab"].items():
            if all(c in letters for c in token.removesuffix(WORD_END)) and (rank := ranks.get(as_bytes(token))) is not None:
                self.ids[rank], self.ends[rank] = i, token.endswith(WORD_END)
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): the ids of word i are ids[first[i]:first[i + 1]]."""
        parts = pc.extract_regex(words, PLAIN) if self.fast else pa.nulls(len(words))
        plain = pc.is_valid(parts).to_numpy(zero_copy_only=False)
        size = np.zeros(len(words), np.int64)
        fast_ids = np.zeros(0, np.uint32)
        if plain.any():
            parts = parts.drop_null()
            word, after = pc.utf8_lower(parts.field("word")), parts.field("after")
            marked = pc.if_else(pc.equal(after, ""), word, pc.binary_join_element_wise(word, after, "\0"))
            ranks = np.array(self.fast.encode_ordinary("\0".join(marked.to_pylist()) + "\0"), np.int64)
            fast_ids = self.ids[ranks]
            runs = 1 + pc.not_equal(after, "").to_numpy(zero_copy_only=False)
            last = np.flatnonzero(self.ends[ranks])[np.cumsum(runs) - 1] + 1
            size[plain] = np.diff(last, prepend=0)
        other = self.tokenizer.encode_batch(pc.filter(words, pa.array(~plain)).to_pylist(), add_special_tokens=False)
        other_ids = [x.ids for x in other]
        size[~plain] = [len(x) for x in other_ids]
        first = np.append(0, np.cumsum(size))
        ids = np.zeros(first[-1], np.uint32)
        from_fast = np.repeat(plain, size)
        ids[from_fast] = fast_ids
        ids[~from_fast] = np.array([i for x in other_ids for i in x], np.uint32)
        return ids, first

    def encode(self, text: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first) of texts, each with ``end_id`` at its end; a null is empty."""
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(text, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        ids, first = self.of_words(words.dictionary)
        which = words.indices.to_numpy()
        size = np.diff(first)[which]
        bounds = np.append(0, np.cumsum(size))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        total = np.append(0, np.cumsum(size))
        at = np.arange(total[-1]) + np.repeat(first[which] - total[:-1], size)
        return np.insert(ids[at], bounds[1:], end_id), bounds + np.arange(len(bounds))
