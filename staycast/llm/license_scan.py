"""Find licence statements in texts with ordered signature rules.

Every licence has a name, written as a regular expression over lower-case words
with one space between them, and key words of which a text must hold one before
its rules are tried; every way to write the name holds one of them. Names are looked for
in four forms, from a machine-readable tag to a mere mention. Typical passages show a
licence whose text stands there without its name. Where finds overlap, one that lies within another of the
same or a higher rank is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.text import ALNUM, batches, hash_phrase, split

#: label | key words | name. "#1.1" stands for a version, with or without "version" or "v".
LICENSES = """
mit | mit expat | (?:mit|expat)(?: x11)? licen[cs]e
mit-0 | mit | (?:mit no attribution|mit 0 licen[cs]e)
apache-2 | apache | apache(?: software)?(?: licen[cs]e)? #2.0
apache-1.1 | apache | apache(?: software)?(?: licen[cs]e)? #1.1
apache-1 | apache | apache(?: software)?(?: licen[cs]e)? #1.0
apache | apache | apache(?: software)? licen[cs]e
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd|four clause bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd|three clause bsd)(?: licen[cs]e)?
bsd-2-clause | bsd freebsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd licen[cs]e|two clause bsd)
0bsd | 0bsd bsd | (?:0bsd|zero clause bsd|bsd zero clause)(?: licen[cs]e)?
bsd | bsd | bsd(?: style)? licen[cs]e
isc | isc | isc licen[cs]e
gpl-3 | gpl gplv3 general | (?:gnu )?(?:gplv3|(?:gpl|general public licen[cs]e) #3.0)(?: only| or later| or any later version)?
gpl-2 | gpl gplv2 general | (?:gnu )?(?:gplv2|(?:gpl|general public licen[cs]e) #2.0)(?: only| or later| or any later version)?
gpl-1 | gpl general | (?:gnu )?(?:gpl|general public licen[cs]e) #1.0
gpl | gnu gpl | gnu (?:gpl|general public licen[cs]e)
lgpl-3 | lgpl lesser lgplv3 | (?:gnu )?(?:lgplv3|(?:lgpl|lesser general public licen[cs]e) #3.0)(?: only| or later)?
lgpl-2.1 | lgpl lesser | (?:gnu )?(?:lgpl|lesser general public licen[cs]e) #2.1(?: only| or later)?
lgpl-2 | lgpl library | (?:gnu )?(?:lgpl|library general public licen[cs]e) #2.0(?: only| or later)?
lgpl | lgpl lesser | gnu (?:lgpl|lesser general public licen[cs]e)
agpl-3 | agpl affero agplv3 | (?:gnu )?(?:agplv3|(?:agpl|affero general public licen[cs]e) #3.0)(?: only| or later)?
agpl | agpl affero | gnu (?:agpl|affero general public licen[cs]e)
gfdl-1.3 | gfdl documentation | (?:gnu )?(?:gfdl|free documentation licen[cs]e) #1.3
gfdl-1.2 | gfdl documentation | (?:gnu )?(?:gfdl|free documentation licen[cs]e) #1.2
gfdl | gfdl documentation | gnu (?:gfdl|free documentation licen[cs]e)
mpl-2 | mpl mozilla | (?:mpl|mozilla public licen[cs]e) #2.0
mpl-1.1 | mpl mozilla | (?:mpl|mozilla public licen[cs]e) #1.1
mpl | mozilla | mozilla public licen[cs]e
epl-2 | epl eclipse | (?:epl|eclipse public licen[cs]e) #2.0
epl-1 | epl eclipse | (?:epl|eclipse public licen[cs]e) #1.0
edl-1 | eclipse | eclipse distribution licen[cs]e #1.0
cddl-1.1 | cddl distribution | (?:cddl|common development and distribution licen[cs]e) #1.1
cddl-1 | cddl distribution | (?:cddl|common development and distribution licen[cs]e) #1.0
cpl-1 | cpl common | (?:cpl|common public licen[cs]e) #1.0
eupl-1.2 | eupl european | (?:eupl|european union public licen[cs]e) #1.2
eupl-1.1 | eupl european | (?:eupl|european union public licen[cs]e) #1.1
osl-3 | osl software | (?:osl|open software licen[cs]e) #3.0
afl-3 | afl academic | (?:afl|academic free licen[cs]e) #3.0
artistic-2 | artistic | artistic(?: licen[cs]e)? #2.0
artistic-1 | artistic | artistic(?: licen[cs]e)? #1.0
bsl-1 | boost bsl | (?:bsl|boost software licen[cs]e) #1.0
busl-1.1 | busl business | (?:busl|business source licen[cs]e) #1.1
zlib | zlib | zlib(?: libpng)? licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
postgresql | postgresql | postgresql licen[cs]e
python-2 | python psf | (?:python|psf)(?: software foundation)? licen[cs]e(?: #2.0)?
php-3 | php | php licen[cs]e #3.01?
ruby | ruby | ruby licen[cs]e
openssl | openssl | openssl licen[cs]e
ncsa | ncsa | (?:ncsa|university of illinois ncsa)(?: open source)? licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
ofl-1.1 | ofl font | (?:sil )?(?:ofl|open font licen[cs]e) #1.1
sspl-1 | sspl server | (?:sspl|server side public licen[cs]e) #1.0
elastic-2 | elastic | elastic licen[cs]e #2.0
mulan-2 | mulan mulanpsl | (?:mulanpsl|mulan permissive software licen[cs]e) #2.0
upl-1 | upl permissive | (?:upl|universal permissive licen[cs]e) #1.0
odbl-1 | odbl odc | (?:odbl|odc open database licen[cs]e) #1.0
odc-by-1 | odc | (?:odc by|odc attribution licen[cs]e) #1.0
pddl-1 | pddl odc | (?:pddl|odc public domain dedication and licen[cs]e) #1.0
cc0-1 | cc0 commons | (?:cc0|creative commons zero)(?: #1.0)?(?: universal)?
cc-by-nc-nd | nc noncommercial | (?:cc by nc nd|creative commons attribution noncommercial noderiv(?:ative)?s)(?: #4.0| #3.0)?
cc-by-nc-sa | nc noncommercial | (?:cc by nc sa|creative commons attribution noncommercial sharealike)(?: #4.0| #3.0)?
cc-by-nc | nc noncommercial | (?:cc by nc|creative commons attribution noncommercial)(?: #4.0| #3.0)?
cc-by-nd | cc creative | (?:cc by nd|creative commons attribution noderiv(?:ative)?s)(?: #4.0| #3.0)?
cc-by-sa | cc creative | (?:cc by sa|creative commons attribution share ?alike)(?: #4.0| #3.0)?
cc-by | cc creative | (?:cc by|creative commons attribution)(?: #4.0| #3.0)?
cc | creative | creative commons licen[cs]e
rail | rail openrail | open ?rail(?: m)? licen[cs]e
public-domain | domain | (?:dedicated to|released into|in) the public domain
all-rights-reserved | reserved | all rights reserved
proprietary | proprietary | proprietary (?:and confidential|licen[cs]e)
"""

#: label | key words | a passage of the licence's own text.
PASSAGES = """
mit | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | endorse | nor the names of (?:its|his|their) contributors may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc | fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
apache-2 | agreed | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
gpl | hope | this program is distributed in the hope that it will be useful but without any warranty
lgpl | hope | this library is distributed in the hope that it will be useful but without any warranty
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1 | organization | free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | verbatim | copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
postgresql | agreement | for any purpose without fee and without a written agreement is hereby granted
ofl-1.1 | font | permission is hereby granted free of charge to any person obtaining a copy of the font software
artistic-2 | standard | you are permitted to use the standard version and create and use modified versions for any purpose without restriction
cc0-1 | deed | the person who associated a work with this deed has dedicated the work to the public domain
cc | redistribute | you are free to share copy and redistribute the material in any medium or format
"""
PASSAGE_SCORE = 0.95

#: From the highest rank: confidence and how the name stands in a text.
FORMS = {
    "tag": (1.0, r"spdx licen[cs]e identifier {}"),
    "grant": (
        0.9,
        r"(?:licen[cs]ed|released|distributed|published|available|provided|offered|covered) "
        r"(?:to you )?(?:under|by) (?:the |a )?(?:terms of (?:the )?)?{}",
    ),
    "terms": (0.8, r"(?:subject to|terms of|conditions of|according to|see) (?:the )?{}"),
    "mention": (0.5, r"{}"),
}

#: No rule matches more words than this.
LONGEST = 40
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_VERSION = re.compile(r"#(\d)\.(\d+\??)")
FOUND = "array<struct<label:string,form:string,score:double,start:long,stop:long>>"


class Rule(NamedTuple):
    label: str
    form: str
    score: float
    keys: frozenset[int]
    pattern: re.Pattern[bytes]


def _bounded(expression: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<![^ ])(?:{expression})(?![^ ])".encode())


def _version(found: re.Match[str]) -> str:
    major, minor = found.groups()
    least = f"(?: {minor})?" if minor == "0" else f" {minor}"
    return f"(?:version |v ?)?{major}{least}"


def _table(lines: str) -> list[list[str]]:
    return [[part.strip() for part in line.split("|", 2)] for line in lines.strip().splitlines()]


def rules(phrases: dict[str, str]) -> list[Rule]:
    """All rules: the given phrases, the licences' passages, then every licence name in each form.

    In a tag a licence may also go by its label, such as ``mit``.
    """

    def keys(words: str) -> frozenset[int]:
        return frozenset(hash_phrase(words.split()).tolist())

    made = [
        Rule(label, "phrase", 1.0, keys(max(text.split(), key=len)), _bounded(re.escape(text).replace(r"\ ", " ")))
        for text, label in phrases.items()
    ]
    for label, words, text in _table(PASSAGES):
        made.append(Rule(label, "passage", PASSAGE_SCORE, keys(words), _bounded(text)))
    table = _table(LICENSES)
    for form, (score, frame) in FORMS.items():
        for label, words, name in table:
            own = "|" + re.sub("[-.]", " ", label) if form == "tag" else ""
            pattern = frame.replace("{}", f"(?:{_VERSION.sub(_version, name)}{own})")
            made.append(Rule(label, form, score, keys(words), _bounded(pattern)))
    return made


def detect(text: str, present: set[int], signatures: list[Rule]) -> list[tuple]:
    """The finds left in a text of which ``present`` are the key words' hashes.

    Each is a label, form, score, and its first word and the one after its last.
    """
    words = _WORD.findall(text.encode().lower())
    plain = b" ".join(words)
    heads = np.cumsum([0, *(len(w) + 1 for w in words)])
    kept: list[tuple] = []
    for rule in signatures:
        if present.isdisjoint(rule.keys):
            continue
        for found in rule.pattern.finditer(plain):
            start, stop = (int(np.searchsorted(heads, x, "left")) for x in (found.start(), found.end()))
            kept.append((rule.label, rule.form, rule.score, start, stop))
    # Of equal rank, the longer find stands; phrases are always kept.
    kept.sort(key=lambda d: (-d[2], d[3] - d[4], d[3], d[0]))
    out: list[tuple] = []
    furthest: dict[int, int] = {}
    for find in kept:
        start, stop = find[3:]
        covered = any(furthest.get(a, 0) >= stop for a in range(start - LONGEST, start + 1))
        if find[1] == "phrase" or not covered:
            out.append(find)
            furthest[start] = max(stop, furthest.get(start, 0))
    return sorted(out, key=lambda d: (d[3], d[4], d[0]))


def scan(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Licence statements of every whole text: ``doc_id``, ``n_words`` and ``found``.

    ``phrases`` maps lower-case phrases to labels; all their places are found,
    whatever else overlaps them. Words are runs of letters and digits, A-Z
    lower-cased. ``found`` lists label, form, score, ``start`` and ``stop``
    (words from 0) in order of place. A null or empty text has no words and
    finds nothing; repeated rows are scanned one by one.
    """

    def read(data: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = rules(phrases)
        keys = np.array(sorted(set().union(*(r.keys for r in signatures))), np.uint64)
        for whole in data:
            for part in batches(whole, most=4 << 20):
                hashes, bounds = split(part.column("text"), ALNUM)
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                places = np.flatnonzero(keys[at] == hashes)
                edges = np.searchsorted(places, bounds)
                found: list[list[tuple]] = [[] for _ in range(len(part))]
                for i in np.flatnonzero(np.diff(edges)):
                    present = set(hashes[places[edges[i] : edges[i + 1]]].tolist())
                    found[i] = detect(part.column("text")[int(i)].as_py(), present, signatures)
                rows = pa.array([[dict(zip(names, d)) for d in own] for own in found], kind)
                columns = [part.column("doc_id"), pa.array(np.diff(bounds)), rows]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "found"])

    names = ("label", "form", "score", "start", "stop")
    kinds = (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64())
    kind = pa.list_(pa.struct(list(zip(names, kinds))))
    picked = docs.select(F.col("doc_id").cast("long"), "text")
    return picked.mapInArrow(read, f"doc_id long, n_words long, found {FOUND}")
