"""Parse byte-level BPE files from the tokenizers library. Merges are applied elsewhere."""

import json
import unicodedata
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import regex
from tokenizers import Tokenizer

from floorpulse.llm.pair_index import MergeTable
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

# Default pre-tokenization pattern for byte-level BPE, used when a tokenizer does not define its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100 in order.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}

# Below the combining marks, all versions of Unicode agree on letters, case and composition.
FIRST_UNSTABLE_CHARACTER = "\u0300"


def token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class TokenizerFile:
    """A tokenizer file's vocabulary, merges and preprocessing rules. Unsupported options raise ValueError."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        _reject_unsupported_options(
            model, "dropout", "continuing_subword_prefix", "ignore_merges"
        )
        for token in added_tokens:
            _reject_unsupported_options(
                token, "single_word", "lstrip", "rstrip", "normalized"
            )

        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3)
        )
        self.byte_ids = np.array([vocab[char] for char in BYTE_TO_UNICODE], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in BYTE_TO_UNICODE], np.int32
        )
        self.added_ids = {token["content"]: token["id"] for token in added_tokens}

        decoder = config["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder {decoder['type']} is not supported")
        self.separator = b"" if decoder else b" "
        id_to_bytes = {
            token_id: token_to_bytes(token) if decoder else token.encode()
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added_ids.items()
        }
        self.decoded_tokens = [
            id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)
        ]

        self._rules = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_rule_steps(config["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(
            _pattern(_get_rule_steps(config["pre_tokenizer"], "pretokenizers"))
        )

    def pre_tokenizer(self) -> Callable[[str], list[bytes]]:
        """Return a function that splits text without added tokens into the words that merges apply to.

        Python and the tokenizers library ship different versions of the Unicode tables, so text
        on which they might disagree is split by the library.
        """
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        hf_tokenizer = Tokenizer.from_str(
            json.dumps({**self._rules, "model": empty_model})
        )

        def pre_tokenize(text: str) -> list[bytes]:
            if not text.isascii() and max(text) >= FIRST_UNSTABLE_CHARACTER:
                text = (
                    hf_tokenizer.normalizer.normalize_str(text)
                    if self._normalizers
                    else text
                )
                return [
                    token_to_bytes(word)
                    for word, _ in hf_tokenizer.pre_tokenizer.pre_tokenize_str(text)
                ]
            for normalize in self._normalizers:
                text = normalize(text)
            return [word.encode() for word in self._pattern.findall(text)]

        return pre_tokenize


def _reject_unsupported_options(config: dict, *options: str) -> None:
    for option in options:
        if config.get(option):
            raise ValueError(f"the tokenizer option {option} is not supported")


def _get_rule_steps(rule: dict | None, steps_key: str) -> list[dict]:
    return rule.get(steps_key, [rule]) if rule else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s+").sub, " ")
    raise ValueError(f"the normalizer {step} is not supported")


def _pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"the pre-tokenizer {steps} is not supported")
