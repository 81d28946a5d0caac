"""Licence statements in texts, found by ordered signature rules.

A rule is a regular expression over the lower-case words of a text, a priority and
a keyword. Only texts that hold a rule's keyword are searched with it, so almost
all texts cost one pass over their bytes. Where detections overlap, the rule of higher
priority wins, then the longer detection, and whatever lies within an accepted
detection is dropped: "gnu lesser general public license version 3" is one licence,
not three.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import Piece, byte_class, pieces

#: Letters, digits and every byte of a character beyond ASCII.
WORD = byte_class(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
_LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))
_SPACED = bytes(_LOWER[b] if WORD[b] else 32 for b in range(256))

#: Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}

#: Licences by label: how the name is written as words, as a regular expression.
NAMES = {
    "mit": r"mit|expat|x11",
    "mit-0": r"mit no attribution|mit 0",
    "apache-1.1": r"apache(?: software)?(?: license)?(?: version| v)? 1 1",
    "apache-2": r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?",
    "bsd-2-clause": r"(?:simplified|freebsd|2 clause|two clause) bsd|bsd (?:2|two) clause",
    "bsd-3-clause": r"(?:new|modified|revised|3 clause|three clause) bsd|bsd (?:3|three) clause",
    "bsd-4-clause": r"(?:original|4 clause|four clause) bsd|bsd (?:4|four) clause",
    "bsd-0-clause": r"(?:zero clause|0 clause) bsd|bsd zero clause|0bsd",
    "gpl-1": r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?1(?: 0)?",
    "gpl-2": r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?2(?: 0)?",
    "gpl-3": r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?3(?: 0)?",
    "gpl": r"gnu general public|gnu gpl",
    "lgpl-2.1": r"(?:gnu )?(?:lesser general public license|library general public license|lgpl)(?: version| v)? ?2(?: [01])?",
    "lgpl-3": r"(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?3(?: 0)?",
    "lgpl": r"gnu lesser general public|gnu library general public|gnu lgpl",
    "agpl-3": r"(?:gnu )?(?:affero general public license|agpl)(?: version| v)? ?3(?: 0)?",
    "agpl": r"gnu affero general public|gnu agpl",
    "gfdl": r"gnu free documentation|gfdl",
    "mpl-1.1": r"(?:mozilla public license|mpl)(?: version| v)? 1 1",
    "mpl-2": r"(?:mozilla public license|mpl)(?: version| v)? ?2(?: 0)?",
    "epl-1": r"(?:eclipse public license|epl)(?: version| v)? ?1(?: 0)?",
    "epl-2": r"(?:eclipse public license|epl)(?: version| v)? ?2(?: 0)?",
    "cddl-1": r"common development and distribution|cddl",
    "cpl-1": r"common public|cpl 1 0",
    "eupl-1.2": r"european union public|eupl(?: v)?(?: ?1 [12])?",
    "cecill": r"cecill(?: [abc])?",
    "isc": r"isc",
    "zlib": r"zlib(?: libpng)?",
    "libpng": r"libpng",
    "boost-1": r"boost software|bsl 1 0",
    "unlicense": r"unlicense",
    "wtfpl": r"do what the fuck you want to public|wtfpl",
    "artistic-1": r"artistic license 1(?: 0)?",
    "artistic-2": r"artistic license 2(?: 0)?",
    "perl": r"same terms as perl itself",
    "python-2": r"python software foundation|psf",
    "php-3": r"php license version 3(?: 01)?",
    "postgresql": r"postgresql",
    "openssl": r"openssl|ssleay",
    "ofl-1.1": r"sil open font|ofl 1 1",
    "ncsa": r"university of illinois ncsa open source|ncsa",
    "ms-pl": r"microsoft public|ms pl",
    "ms-rl": r"microsoft reciprocal|ms rl",
    "odbl-1": r"open database|odbl(?: 1 0)?",
    "odc-by": r"open data commons attribution|odc by",
    "pddl": r"public domain dedication and|pddl",
    "cc0": r"cc0(?: 1 0)?|cc zero|creative commons zero",
    "cc-by": r"cc by(?: [1-4] [05])?|creative commons attribution(?: [1-4] [05])?",
    "cc-by-sa": r"cc by sa(?: [1-4] [05])?|creative commons attribution share ?alike(?: [1-4] [05])?",
    "cc-by-nd": r"cc by nd(?: [1-4] [05])?|creative commons attribution no ?deriv\w*(?: [1-4] [05])?",
    "cc-by-nc": r"cc by nc(?: [1-4] [05])?|creative commons attribution non ?commercial(?: [1-4] [05])?",
    "cc-by-nc-sa": r"cc by nc sa(?: [1-4] [05])?|creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?",
    "cc-by-nc-nd": r"cc by nc nd(?: [1-4] [05])?|creative commons attribution non ?commercial no ?deriv\w*(?: [1-4] [05])?",
    "llama": r"llama (?:[234](?: [123])? )?community",
    "openrail": r"(?:creativeml )?open ?rail(?: m)?",
}
#: Ways to state a licence: pattern around the name, keyword, priority and confidence.
STATEMENTS = [
    (r"spdx license identifier (?:{})", "spdx", 5, 1.0),
    (r"(?:licensed|released|distributed|published|available|covered|provided|used) (?:under|by) "
     r"(?:the )?(?:terms (?:of|and conditions of) (?:the )?)?(?:{})(?: licen[cs]e)?", "under", 4, 0.95),
    (r"(?:{}) licen[cs]ed?", "licen", 3, 0.8),
    (r"licen[cs]e (?:is )?(?:the )?(?:{})", "licen", 2, 0.7),
    (r"subject to (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?", "subject to", 2, 0.7),
]
#: Statements that name no licence of the list: pattern, keyword, label, priority, confidence.
OTHERS = [
    (r"all rights reserved", "all rights", "proprietary", 1, 0.5),
    (r"(?:dedicated to|released into|placed in|in) the public domain", "public domain", "public-domain", 2, 0.7),
    (r"permission is hereby granted free of charge to any person obtaining a copy", "hereby granted", "mit", 4, 0.9),
    (r"permission to use copy modify and or distribute this software for any purpose", "permission to", "isc", 4, 0.9),
    (r"redistribution and use in source and binary forms", "redistribution and", "bsd", 3, 0.8),
    (r"this is free and unencumbered software", "unencumbered", "unlicense", 4, 0.9),
    (r"cc by nc(?: [1-4] [05])?", "cc by nc", "cc-by-nc", 1, 0.6),
]
#: One of these words stands in every text that a rule or phrase can match.
GATES = (b"licen", b"spdx", b"rights", b"domain", b"hereby", b"permission", b"redistribution",
         b"unencumbered", b"cc ", b"subject", b"under ")


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keyword: str
    priority: int
    confidence: float


class Found(NamedTuple):
    label: str
    first_word: int
    end_word: int
    priority: int
    confidence: float


def _rule(label: str, pattern: str, keyword: str, priority: int, confidence: float) -> Rule:
    return Rule(label, re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])"), keyword, priority, confidence)


@lru_cache(maxsize=1)
def signature_rules() -> list[Rule]:
    """All rules, each way of stating a licence for each name, highest priority first."""
    rules = [_rule(label, way.format(name), *rest) for way, *rest in STATEMENTS
             for label, name in NAMES.items()]
    rules += [_rule(label, way, keyword, *rest) for way, keyword, label, *rest in OTHERS]
    return sorted(rules, key=lambda r: -r.priority)


_BASE = {re.compile(f"(?<![^ ])(?={phrase}(?![^ ]))"): label for phrase, label in PHRASES.items()}


def detections(words: str) -> list[Found]:
    """Licences stated in a text of lower-case words with one space between them."""
    found = []
    for rule in signature_rules():
        if rule.keyword in words:
            for m in rule.pattern.finditer(words):
                first = words.count(" ", 0, m.start())
                found.append(Found(rule.label, first, first + 1 + m[0].count(" "),
                                   rule.priority, rule.confidence))
    found.sort(key=lambda f: (-f.priority, f.first_word - f.end_word, f.first_word, f.label))
    kept: list[Found] = []
    for f in found:
        if not any(k.first_word <= f.first_word and f.end_word <= k.end_word for k in kept):
            kept.append(f)
    return sorted(kept, key=lambda f: (f.first_word, f.end_word))


def _gated(piece: Piece) -> np.ndarray:
    """Texts of a piece that hold one of the gate words."""
    spaced = piece.data.tobytes().translate(_SPACED)
    found = set()
    for gate in GATES:
        at = spaced.find(gate)
        while at >= 0:
            text = int(np.searchsorted(piece.ends, at, "right")) - 1
            found.add(text)
            at = spaced.find(gate, int(piece.ends[text + 1]))
    return np.array(sorted(found), int)


SCHEMA = ("n_words long, phrases array<struct<label: string, first_word: long>>, "
          "licenses array<struct<label: string, first_word: long, end_word: long, "
          "priority: int, confidence: double>>")
_PHRASES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
_LICENSES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                ("end_word", pa.int64()), ("priority", pa.int32()),
                                ("confidence", pa.float64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words = np.zeros(batch.num_rows, np.int64)
        phrases: list[list] = [[] for _ in range(batch.num_rows)]
        licenses: list[list] = [[] for _ in range(batch.num_rows)]
        for first, last, piece in pieces(batch.column(1)):
            starts, _ = piece.runs(WORD[piece.data])
            n_words[first:last] = np.diff(piece.per_text(starts))
            for i in _gated(piece):
                raw = piece.data[piece.ends[i]:piece.ends[i + 1]].tobytes()
                words = raw.translate(_SPACED).decode("latin-1")
                words = re.sub(" +", " ", words).strip(" ")
                phrases[first + i] = sorted(
                    ({"label": label, "first_word": words.count(" ", 0, m.start())}
                     for pattern, label in _BASE.items() for m in pattern.finditer(words)),
                    key=lambda p: p["first_word"])
                licenses[first + i] = [f._asdict() for f in detections(words)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words), pa.array(phrases, _PHRASES),
             pa.array(licenses, _LICENSES)], ["id", "n_words", "phrases", "licenses"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, phrases, licenses`` for every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z folded.
    ``phrases`` lists every place of the fixed :data:`PHRASES`; ``licenses`` lists the
    detections of the signature rules that no other detection contains, with the words
    they cover. A null or empty text has no words and no licence. Repeated rows and null ids
    stay, other columns are left out.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_scan, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col))
