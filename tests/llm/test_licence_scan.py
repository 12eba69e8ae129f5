import hashlib
import re
import textwrap

from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_tuples
from tinetrack.llm import known_licences as known
from tinetrack.llm.frames import read_table
from tinetrack.llm.licence_scan import scan_licences
from tinetrack.sources.records import from_records


def test_full_text_match_ignores_formatting_but_not_wording(spark):
    bsd = known.BSD.format(third_clause=known.BSD_THIRD_CLAUSE)
    british_mit = (
        known.MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace("AND ", "& ")
    )
    # The copyright holders in these test cases are fictitious.
    cases = {
        f"MIT License\r\n\r\nCopyright (c) 2019 A. Nobody\r\n{known.MIT}": "MIT",
        textwrap.indent(textwrap.fill(british_mit.upper(), 41), " * "): "MIT",
        "# © Nobody Ltd\nAll rights reserved.\n"
        + re.sub(r"\d\.", "*", bsd): "BSD-3-Clause",
        bsd.replace("copyright holder", "copyright\nowner"): "BSD-3-Clause",
        known.APACHE_HEADER.replace("http:", "https:"): "Apache-2.0",
        known.MIT.replace("free of charge", "for a fee"): None,
        known.MIT + "The Software shall not be sold.": None,
    }
    rows = scan_licences(documents(spark, list(cases))).orderBy("doc_id").collect()
    assert [row.licence for row in rows] == list(cases.values())
    assert rows[-1].licences == rows[-2].licences == []


def test_notices_match_only_entire_lines_or_paragraphs(spark):
    texts = [
        f"{LONG_TEXT}\nReleased under the MIT licence!\n// SPDX-License-Identifier: MPL-2.0",
        f"{generate_text(1, 20)}\n\n{known.GPL_HEADER.format(version=3)}\n{generate_text(2, 20)}",
        "Licensed under CC BY-NC 4.0.",
        "This is not released under the MIT License.",
    ]
    result = scan_licences(documents(spark, texts))
    assert not re.search("Python|Arrow", get_physical_plan(result))
    assert collect_tuples(result, "doc_id", "licence", "licences") == [
        (0, None, ["MIT", "MPL-2.0"]),
        (1, None, ["GPL-3.0-or-later"]),
        (2, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        (3, None, []),
    ]


def test_edge_case_rows_and_catalogue_entries(spark):
    entries = [
        ("B", "one"),
        ("A", "ONE."),
        ("A", "one"),
        ("C", None),
        ("D", "?"),
        (None, "one"),
    ]
    schema = {"licence": "string", "text": "string"}
    catalogue = from_records(spark, entries, schema)
    empty_catalogue = from_records(spark, [], schema)
    rows = scan_licences(create_edge_case_documents(spark), catalogue).collect()
    matched = [tuple(row) for row in rows if row.licences]
    assert matched == [(5, hashlib.sha256(b"one").hexdigest(), "A", ["A", "B"])]
    assert [[row.doc_id for row in rows].count(n) for n in (1, 7, 8, None)] == [
        1,
        1,
        2,
        2,
    ]
    assert (
        scan_licences(documents(spark, ["one"]), empty_catalogue).first().licences == []
    )
    assert scan_licences(documents(spark, []), catalogue).collect() == []
