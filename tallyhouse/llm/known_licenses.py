"""Built-in licence texts and notices for the licence scan, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import create_lookup_table

RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Identifier prefix patterns for each category, ordered from most to least restrictive.
CATEGORIES = {
    "proprietary": RIGHTS_RESERVED,
    "noncommercial": "CC-BY-NC",
    "no_derivatives": "CC-BY-ND",
    "copyleft": "AGPL|GPL|LGPL|GFDL|MPL|EPL|EUPL|CDDL|CC-BY-SA",
    "permissive": "MIT|ISC|BSD|0BSD|Apache|Zlib|BSL|CC-BY",
    "public_domain": "CC0|Unlicense",
}

# Precomputed scan `digest` of each long licence's published text. A second entry, where present, covers the text
# without its appendix, i.e. up to and including "END OF TERMS AND CONDITIONS".
LONG_LICENSE_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a",
    ),
    ("CC0-1.0", "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "d2c0620f3da5f8181335afc3fb633b9e18cb7d6c146a4a0864cd484228aebabf"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)

# Licence name aliases used in notices and titles.
_NAMES = {
    "MIT": ("MIT", "MIT License", "MIT License (MIT)"),
    "ISC": ("ISC", "ISC License"),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
}
_VERSIONED_NAMES = {
    "Apache": ("Apache License", ("1.1", "2.0")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "CC-BY": ("Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "License:",
)


def load_standard_licenses(spark: SparkSession) -> DataFrame:
    """Return `(license, text)` rows for common short licences, standard headers of long ones, and one-line notices."""
    return create_lookup_table(
        spark,
        [*_iter_bundled_texts(), *_generate_notices()],
        "license string, text string",
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of `<identifier>.txt` files, such as the SPDX licence list, into `(license, text)` rows."""
    identifier = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        identifier.alias("license"), F.col("value").alias("text")
    )


def _iter_bundled_texts() -> Iterator[tuple[str, str]]:
    """Yield each text in `licenses/` as is and with each title variant. Long licences only have a header bundled."""
    for file in sorted(Path(__file__).with_name("licenses").glob("*.txt")):
        identifier = file.stem.removesuffix(".header")
        text = file.read_text(encoding="utf-8")
        yield identifier, text
        for article, name in product(("", "The "), _NAMES.get(identifier, ())):
            yield identifier, f"{article}{name}\n\n{text}"


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield RIGHTS_RESERVED, "All rights reserved."
    for identifier, names in _iter_license_names():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        articles = ("", "the", "a") if identifier.startswith("CC") else ("", "the")
        for parts in product(
            _NOTICE_PREFIXES, articles, (identifier, f"{identifier} License", *names)
        ):
            yield identifier, " ".join(parts)


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _NAMES.items()
    for base_id, (name, versions) in _VERSIONED_NAMES.items():
        for version in versions:
            if base_id.startswith("CC"):
                names = [
                    f"{name} {version}{suffix}"
                    for suffix in ("", " License", " International License")
                ]
            else:
                version_variants = dict.fromkeys([version, version.removesuffix(".0")])
                prefixes = (
                    f"{name} ",
                    f"{name} v",
                    f"{name}, version ",
                    f"{base_id} v",
                )
                names = [
                    prefix + variant
                    for prefix, variant in product(prefixes, version_variants)
                ]
            yield f"{base_id}-{version}", tuple(names)
            if name.startswith("GNU"):
                yield f"{base_id}-{version}-only", ()
                yield f"{base_id}-{version}-or-later", ()
