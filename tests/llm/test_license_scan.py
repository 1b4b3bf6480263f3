from shelfwise.llm.license_scan import scan_licenses
from shelfwise.llm.license_texts import TEXTS


def test_whole_texts_and_notices(spark):
    mit, isc, bsd = TEXTS[0][1], TEXTS[2][1], TEXTS[5][1]
    rows = [  # the owners named here are made up
        (1, "Copyright (c) 1999 Some Body\n\n" + mit.upper().replace(",", " ,"), "MIT", []),
        (2, "(C) 2001 Nobody\nAll rights reserved.\n" + bsd.replace("copyright holder ", "copyright  owner "), "BSD-3-Clause", []),
        (3, isc.replace("\n", "\r\n  * "), "ISC", []),
        (4, mit.replace("sublicense", "sub-licence"), "MIT", []),
        (5, mit + " One more term.", None, []),
        (6, "Some text.\n-- released under the MIT Licence --\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.", None, ["CC-BY-NC-4.0", "MIT"]),
        (7, None, None, []), (8, "", None, []), (9, "word " * 50_000, None, []), (9, "word " * 50_000, None, []),
        (10, "Licensed under the Apache License, Version 2.0.", "Apache-2.0", ["Apache-2.0"]),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _, _ in rows], "doc_id long, text string, license string")
    out = sorted((r.doc_id, r.license, r.notices) for r in scan_licenses(docs).collect())
    assert out == [(i, name, notices) for i, _, name, notices in sorted(rows, key=lambda r: r[0])]
    assert scan_licenses(docs.where("false")).count() == 0
    assert scan_licenses(docs, []).where("license is not null").count() == 0


def test_long_licences_and_single_lines(spark):
    apache, gpl = (next(t for name, t in TEXTS if name == wanted and len(t) > 9000) for wanted in ("Apache-2.0", "GPL-3.0-only"))
    rows = [(1, apache, "Apache-2.0", []), (2, gpl, "GPL-3.0-only", []), (3, gpl.partition("END OF TERMS")[0], "GPL-3.0-only", []),
            (4, "Some text.\n" + " ".join(TEXTS[0][1].split()) + "\nMore text.", None, ["MIT"]),
            (5, "Some text.\nThis project is licensed under the Mozilla Public License 2.0", None, ["MPL-2.0"])]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    out = sorted((r.doc_id, r.license, r.notices) for r in scan_licenses(docs).collect())
    assert out == [(i, name, notices) for i, _, name, notices in rows]
