"""Licence scans: whole texts looked up among the digests of known licences.

Before hashing, a text is brought to a canonical form, so that copies which differ only in
case, punctuation, line breaks, the copyright holder or a spelling variant share a digest.
A document is looked up as a whole and line by line, which also finds the one-line notices
that sit under articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in licences.
EQUIVALENT = {
    "acknowledgment": "acknowledgement", "analog": "analogue", "analyze": "analyse", "artifact": "artefact",
    "authorization": "authorisation", "authorized": "authorised", "caliber": "calibre", "canceled": "cancelled",
    "capitalizations": "capitalisations", "catalog": "catalogue", "categorize": "categorise", "center": "centre",
    "emphasized": "emphasised", "favor": "favour", "favorite": "favourite", "fulfill": "fulfil",
    "fulfillment": "fulfilment", "initialize": "initialise", "judgment": "judgement", "labeling": "labelling",
    "labor": "labour", "license": "licence", "licensed": "licenced", "maximize": "maximise",
    "modeled": "modelled", "modeling": "modelling", "noncommercial": "non commercial", "offense": "offence",
    "optimize": "optimise", "organization": "organisation", "organize": "organise", "practice": "practise",
    "program": "programme", "realize": "realise", "recognize": "recognise", "signaling": "signalling",
    "sublicense": "sub licence", "utilization": "utilisation", "while": "whilst", "wilfull": "wilful",
    "http": "https",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

#: Licence names with their texts, in the forms they are found in.
KNOWN = {
    "MIT": [_MIT, "MIT License " + _MIT, "The MIT License (MIT) " + _MIT, "MIT License",
            "Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the MIT License."],
    "ISC": [f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all "
            f"copies. {_ISC_TERMS}", f"ISC License {_ISC_GRANT}, provided that the above copyright notice and "
            f"this permission notice appear in all copies. {_ISC_TERMS}", "Licensed under the ISC License."],
    "0BSD": [f"{_ISC_GRANT}. {_ISC_TERMS}", f"BSD Zero Clause License {_ISC_GRANT}. {_ISC_TERMS}"],
    "BSD-2-Clause": [f"{_BSD_GRANT} {_BSD_TERMS}", f"BSD 2-Clause License {_BSD_GRANT} {_BSD_TERMS}"],
    "BSD-3-Clause": [f"{_BSD_GRANT} {_BSD_NAMES} {_BSD_TERMS}",
                     f"BSD 3-Clause License {_BSD_GRANT} {_BSD_NAMES} {_BSD_TERMS}",
                     "Licensed under the BSD 3-Clause License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
                   "Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Released under CC0 1.0."],
}

#: Digests of licences too long to hold here: each text with and without its appendix on how to apply it,
#: and in the wordings and with the postal addresses it has been published with.
WHOLE_TEXTS = {
    "Apache-2.0": (
        "0df71e5e48053605450c733cf786d715 2c55966bcecfafc1c7ed9f4e04066370 6ca5cf595215278db3dfd58bb3ddb8a2 "
        "8966895ce48fee67a3b5b8cfb4e54c01 bae07e7d18895866af967e951d90f189 d0ca8fc9924655bc090b9e6ce35cb9a5 "
        "e5e8c9862f071d712502f30c0f211646 f59ee53eff8b79e39a9ab39aaed53009 fe5eea322c80934b1678e8b0d80c12cb"),
    "BSD-3-Clause": (
        "1fe403cf40c611de26f2237acb66e0e0"),
    "CC0-1.0": (
        "3f9c5168a968165808d071b5edf3c0ba 5b6af46d485e64612bfd0783a5f89b9a"),
    "GFDL-1.2": (
        "d38afac187e6e63c977f2725d19c9e21"),
    "GFDL-1.3": (
        "254e48777c40969f10b56ebff1b20558"),
    "GPL-1.0": (
        "5484ee9c15dfb5d0604d6559530b7a1b af7b0d4d508246a2bfd13e0c6078836a c2312f4d153b26a0ee4e6c0853945305"),
    "GPL-2.0": (
        "11580a7620d50e062dff4d5eca8800ec 1ebd05de39b4e076f83cee9c8745df10 28ec823e08e1f09c3e67227d5e1f4645 "
        "4bf85d677f7c5282ab11459c148fbed2 5054096e4751918eaac073f299feee72 627b956aaa8c3643d49decd4581f79e9 "
        "7934c3bc187c8a9bc3967036d5427ce5 7c8257557daecbae766e2fb5bf88f059 80271ba0c2cfdebc015ae6d4a55fedb8 "
        "81869a4b2ee7e4970b615c0cbce4aec1 8226082e5d19e8efde0b54bc171cffa9 93ea2df1f9e5e8157925c1608e905482 "
        "a9a9e9dc94d556e358be4560f8bb3a03 ad5d33d41e0f0015a58a16b268ddd53f af45df386ff6cc67141874a7fd0a80d0 "
        "d188f2d3ef8895e86794e475cf8dd593 d7e79dd9168a9403ff3cbae4ffbddaf4 ee4bdf0aea6f98c48ce8a8cbeade628c "
        "f429cb648db5604bbd00928b4feddd5b fd33aeca02a203466ea90a3906df9c12 fec2408e89ed3eeb95d0b6708fb4cadc"),
    "GPL-3.0": (
        "1a1dad9a9a5718f6836bbb7b93ab2f95 3ca530a10f94db12e68424018a92e24b 6061cb24316757742e6c64404e503b52 "
        "84b21fd05a888e57e13ccc96d4ea389e"),
    "LGPL-2.0": (
        "3486d5108baf571bfa8d56b1344a2669 3ed218f6de94fe13a99188b8bdaea0f4 4757e9985b29263498bb4abf7f4887df "
        "57ed27577df17c4d013013615cf083bb 59f1100664b1e2e54946e40b6c95ee3b 6b5b1977ffc0020ebf0e5b1a777c4c9b "
        "85ccc7838b63184b588f2ea8a4f815c3 ab97b36316d60751859541a1750d690f bf958ccaf7128b2e8af0c50798cfd568 "
        "c1d21c84c939fa686dc2503821ada129 d7fd875e1c4e43a4f07dc1fecb6b4683 f351eb36b7114edd172c8ccc708f18b6"),
    "LGPL-2.1": (
        "2a2a6dea0322f5fcb5168c39331e535d 5df89847357afc11f79570219a4861e9 82c6ce62ceb0b23349acc50479ccdb08 "
        "99818dc32b5b0cc2f56a6e00d3d2f3ab 99d8300ca762a478c7baaffd2d2af518 b5fd17c707f69149f853e5d7779913bb "
        "b7d2ded1b07b8081946d08f1f2eea783 bcb987ad0906b97ca2e6411ce1af398e c178878b84c3c667e29715d1ae0eda30 "
        "ccd194cfbf9eca1d7c4f7dc092ee9068 e9b9a8be7f868d706ccd748202bee0d9 f4b5b0db7e9a4da6734f3faae3182c81"),
    "LGPL-3.0": (
        "b0dcebbf1f49dc01a230c52a5d0db21e"),
    "MPL-1.1": (
        "0d5abda5135793acf5375707a931a155"),
    "MPL-2.0": (
        "aedc1795272eec8f931d30731743d74f"),
}

_COPYRIGHT_LINE = re.compile(
    r"^[^\w\n]*(?:copyright|copr|\(c\)|©)(?:\W*(?:\(c\)|©|copyright|[0-9]{4})).*$|^[^\w\n]*all rights reserved\W*$",
    re.IGNORECASE | re.MULTILINE)
#: Lines that name a holder right after the mark; the words listed go on with a sentence of a licence.
_HOLDER_LINE = re.compile(
    r"^[^\w\n]*(?:©|(?:copyright|copr)\b(?![^\w\n]*(?:$|(?:also|and|are|disclaimers?|doctrines|holders?|if|in|"
    r"infringements?|interests?|is|laws?|licen[cs]es?|like|lines?|notices?|of|on|or|owners?|ownership|patents?|"
    r"permissions?|protection|remains|resulting|statements?|those|treaty|treaties|"
    r"the(?= (?:library|program|software)\b|[^\w\n]*$))"
    r"\b))).*$", re.MULTILINE)
#: The same for the mark (c), which otherwise numbers a clause after (b).
_C_LINE = re.compile(r"^[^\w\n(]*\(c\).*$", re.MULTILINE)
_WORDS = re.compile(r"[^\W_]+")
_VARIANT = re.compile(r"\b(?:" + "|".join(sorted(EQUIVALENT, key=len, reverse=True)) + r")\b")


def canonical(text: str) -> str:
    """The text's words in lower case, without copyright lines, in one spelling."""
    lowered = text.lower()
    if "copyright" in lowered or "©" in lowered or "(c)" in lowered or "reserved" in lowered:
        lowered = _HOLDER_LINE.sub(" ", _COPYRIGHT_LINE.sub(" ", lowered))
        if "(b)" not in lowered:
            lowered = _C_LINE.sub(" ", lowered)
    return _VARIANT.sub(lambda m: EQUIVALENT[m[0]], " ".join(_WORDS.findall(lowered)))


def digest(text: str) -> str:
    """32 hexadecimal digits for the canonical text; empty for a text without words."""
    words = canonical(text)
    return xxhash.xxh3_128_hexdigest(words.encode("utf-8", "surrogatepass")) if words else ""


def known_digests(known: dict[str, list[str]] | None = None) -> dict[str, str]:
    """The known texts' digests with the licences' names; by default, of all texts that this module knows."""
    whole = {} if known else {value: name for name, values in WHOLE_TEXTS.items() for value in values.split()}
    return whole | {digest(text): name for name, texts in (known or KNOWN).items() for text in texts}


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole, lines = [], []
        for text in batch.column("text").to_pylist():
            parts = (text or "").split("\n")
            whole.append(digest(text or ""))
            lines.append(sorted({digest(part) for part in parts} - {""}) if len(parts) > 1 else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(whole, pa.string()), pa.array(lines, pa.list_(pa.string()))],
            ["id", "digest", "lines"])


def scan_licences(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  known: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document row: its id, digest, licence and notices.

    `licence` names the known text that the whole document is, or is null; `notices` lists
    the licences that single lines of it are.  The digest of a null text or one without words
    is empty and matches nothing.  Repeated rows each give a row; other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    digests = known_digests(known)
    # The list of known texts is part of the library, so it is small enough for every task.
    table = F.broadcast(documents.sparkSession.createDataFrame(
        sorted(digests.items()), "digest string, licence string"))
    names = F.create_map(*[F.lit(x) for pair in digests.items() for x in pair])
    notices = F.array_compact(F.transform("lines", lambda line: F.element_at(names, line)))
    return rows.mapInArrow(_digested, f"id {id_type}, digest string, lines array<string>").join(
        table, "digest", "left").select(
        F.col("id").alias(doc_id), "digest", "licence", F.array_sort(F.array_distinct(notices)).alias("notices"))
