"""Brute-force Python references for the corpus queries, sharing no code with the Spark versions."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridelake.llm.tables import PIECE_MODEL, WORD_VOCABULARY, vocabulary_path

IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def get_content_bytes(row: dict, column: str = "text") -> bytes:
    return (row[column] or "").encode()


def sliding_windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def mark_repeated_positions(sequences: list, size: int) -> list[list[bool]]:
    counts = Counter(
        hash(window)
        for sequence in sequences
        for window in sliding_windows(sequence, size)
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for start, window in enumerate(sliding_windows(sequence, size)):
            if counts[hash(window)] > 1:
                mask[start : start + size] = [True] * size
    return masks


def substring_dedup(documents: list[dict], size: int = 35) -> list[dict]:
    tokenized = [tuple(get_content_bytes(row).split()) for row in documents]
    return [
        {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_removed": sum(mask),
            "kept_sha256": sha256(
                b" ".join(w for w, removed in zip(words, mask) if not removed)
            ),
        }
        for row, words, mask in zip(
            documents, tokenized, mark_repeated_positions(tokenized, size)
        )
    ]


def suffix_array_dedup(documents: list[dict], size: int = 400) -> list[dict]:
    texts = [get_content_bytes(row) for row in documents]
    return [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(text),
            "n_removed": sum(mask),
            "n_spans": sum(
                removed and not prev for prev, removed in zip([False, *mask], mask)
            ),
            "kept_sha256": sha256(
                bytes(byte for byte, removed in zip(text, mask) if not removed)
            ),
        }
        for row, text, mask in zip(
            documents, texts, mark_repeated_positions(texts, size)
        )
    ]


def quality_counts(documents: list[dict]) -> list[dict]:
    def compute_metrics(row: dict) -> dict:
        text = get_content_bytes(row)
        words = tuple(text.split())
        lines = [line for line in text.split(b"\n") if line.split()]
        n_repeat_words = sum(mark_repeated_positions([words], 3)[0])
        return {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "word_chars": len(b"".join(words).decode()),
            "n_symbols": sum(byte in b"#*$%&|<>" for byte in text),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeat_words,
            "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
        }

    return [compute_metrics(row) for row in documents]


def _is_valid(kind: str, match: str) -> bool:
    digits = [int(character) for character in match if character.isdigit()]
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    if kind == "card":
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_identifier_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def identifier_counts(documents: list[dict]) -> list[dict]:
    def count_identifiers(row: dict) -> dict:
        spans = find_identifier_spans(row["text"])
        kind_counts = Counter(span.partition(":")[0] for span in spans)
        count_columns = {f"n_{kind}": kind_counts[kind] for kind in IDENTIFIER_PATTERNS}
        return {
            "doc_id": row["doc_id"],
            **count_columns,
            "base_sha256": sha256(",".join(spans)),
        }

    return [count_identifiers(row) for row in documents]


def jaccard_join(
    documents: list[dict], shingle_words: int = 5, percent: int = 75
) -> list[dict]:
    def get_shingles(row: dict) -> frozenset:
        words = tuple(get_content_bytes(row).lower().split())
        return frozenset(
            sliding_windows(words, min(shingle_words, len(words))) if words else ()
        )

    shingle_sets = [get_shingles(row) for row in documents]
    components = {shingles: {shingles} for shingles in shingle_sets if shingles}
    for left, right in combinations(components, 2):
        if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
            continue
        n_common = len(left & right)
        is_similar = 100 * n_common >= percent * (len(left) + len(right) - n_common)
        if is_similar and components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))

    doc_ids = defaultdict(list)
    for row, shingles in zip(documents, shingle_sets):
        if shingles and row["doc_id"] is not None:
            doc_ids[id(components[shingles])].append(row["doc_id"])
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingles),
            "component_id": (
                min(doc_ids[id(components[shingles])], default=None)
                if shingles
                else row["doc_id"]
            ),
        }
        for row, shingles in zip(documents, shingle_sets)
    ]


def decontamination(
    documents: list[dict], benchmark: list[dict], size: int = 10
) -> list[dict]:
    def tokenize(row: dict) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", get_content_bytes(row).lower()
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item in benchmark:
        if words := tokenize(item):
            for ngram in sliding_windows(words, min(size, len(words))):
                item_ids_by_ngram[ngram].add(item["item_id"])
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}

    def check_contamination(row: dict) -> dict:
        words = tokenize(row)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        return {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "n_items": len(item_ids),
            "items_sha256": sha256(",".join(sorted(map(str, item_ids)))),
            "contaminated": bool(hit_positions),
        }

    return [check_contamination(row) for row in documents]


def load_sentencepiece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))


def sentencepiece_round_trip(documents: list[dict]) -> list[dict]:
    tokenizer = load_sentencepiece_model()
    return [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(tokenizer.decode(ids)),
        }
        for row in documents
        for ids in [tokenizer.encode(row["text"] or "")]
    ]


def encode_token_ids(
    texts: list[str | None],
    special_as_text: bool = False,
    vocabulary_name: str = WORD_VOCABULARY,
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = special_as_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def token_files(documents: list[dict]) -> list[dict]:
    """Return token offsets, counts and checksums. ``documents`` must be in storage order."""
    rows, offset = [], 0
    for row, ids in zip(
        documents, encode_token_ids([row["text"] for row in documents])
    ):
        token_bytes = b"".join(token_id.to_bytes(4, "little") for token_id in [*ids, 2])
        token_range = {"start": offset, "n_tokens": len(ids) + 1}
        rows.append(
            {
                "doc_id": row["doc_id"],
                **token_range,
                "ids_crc32": zlib.crc32(token_bytes),
            }
        )
        offset += len(ids) + 1
    return rows


def warc_revisits(pages: list[dict]) -> list[dict]:
    rows, first_id_by_payload = [], {}
    for page in sorted(
        pages, key=lambda page: (page["page_id"] is None, page["page_id"])
    ):
        payload = get_content_bytes(page, "html")
        rows.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": (
                    "revisit" if payload in first_id_by_payload else "response"
                ),
                "refers_to": first_id_by_payload.get(payload),
            }
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    return rows
