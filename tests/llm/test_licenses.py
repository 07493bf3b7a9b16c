"""Tests for the license scanner on notices that are not among its templates."""

import pytest

from tallyport.llm.licenses import fit_license_model, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import bag, make_bag

HELD_OUT_NOTICES = {
    "This project is distributed under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy": "MIT",
    "Our code is made available under the Apache License, Version 2.0!": "Apache",
    "You may use it under the terms of the GNU General Public License.": "GPL",
    "Covered by the GNU Lesser General Public License, version 3.": "LGPL",
    "Offered under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "The data are licensed under CC BY 4.0.": "CC-BY",
    "A Creative Commons Attribution-NonCommercial 4.0 International License applies.": "CC-BY-NC",
    "Copyright 2020 Nobody. ALL RIGHTS RESERVED.": "proprietary",
    "He teaches at MIT and lost his license.": "unknown",
    "The Apache trail is open to the public.": "unknown",
    "All tables are reserved, and human rights matter.": "unknown",
    "Taxis are licensed under the city's rules.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n)}.\nReleased under the MIT License.") for n in range(100)
    ]
    return fit_license_model(
        add_conflicting_columns(
            create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), "paragraph"
        )
    )


def test_detects_held_out_notices_embedded_in_text(spark, model):
    rows = [
        (n, f"{generate_text(n)}.\n{notice}\n\n{generate_text(n + 1)}")
        for n, notice in enumerate(HELD_OUT_NOTICES)
    ]
    results = sorted(scan_licenses(create_documents_df(spark, rows), model).collect())
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.license for row in results)))
        == HELD_OUT_NOTICES
    )
    for row, text in zip(results, HELD_OUT_NOTICES):
        if row.families:
            assert [(notice.paragraph, notice.text) for notice in row.notices] == [
                (1, text)
            ]
            assert 0.3 < row.probability <= 1


def test_model_weights_are_sparse(model):
    weights = [
        weight for family_weights in model.weights.values() for weight in family_weights
    ]
    assert weights.count(0) > 0.8 * len(weights)


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    docs_df = create_documents_df(
        spark, [(1, "This project is distributed under the MIT licence.")]
    )
    row = scan_licenses(docs_df, model, min_overlap=0.99).first()
    (notice,) = row.notices
    assert (row.license, notice.family, notice.confirmed) == ("unknown", "MIT", False)


def test_license_grant_at_end_of_long_text_overrides_all_rights_reserved(spark, model):
    text = f"All rights reserved.\n{generate_text(1, 50_000)}.\nReleased under the BSD license."
    row = scan_licenses(create_documents_df(spark, [(1, text)]), model).first()
    assert (row.license, row.families) == ("BSD", ["BSD", "proprietary"])


def test_edge_case_rows_have_unknown_license(spark, model):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "license notices"
    )
    results = bag(
        scan_licenses(docs_df, model), "license", "probability", "size(notices)"
    )
    assert results == make_bag(*[("unknown", None, 0)] * len(EDGE_CASE_ROWS))


def test_fits_model_on_empty_corpus(spark):
    model = fit_license_model(create_documents_df(spark, []))
    assert scan_licenses(create_documents_df(spark, []), model).isEmpty()
    docs_df = create_documents_df(
        spark, [(1, "Licensed under the ISC License."), (2, generate_text(1))]
    )
    assert bag(scan_licenses(docs_df, model), "license") == make_bag(
        ("ISC",), ("unknown",)
    )
