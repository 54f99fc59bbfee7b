"""Standard notices and characteristic sentences used to detect common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A ``text`` snippet that identifies a ``license``, named by its SPDX identifier where one exists."""

    license: str
    category: str
    text: str


def _make_templates(license_id: str, category: str, *texts: str) -> list[Template]:
    return [Template(license_id, category, text) for text in texts]


def _make_gnu_templates(license_id: str, name: str, version: str) -> list[Template]:
    fsf_notice = f"{name} as published by the Free Software Foundation, either version {version} of the License"
    return _make_templates(
        license_id, "copyleft", f"under the {name}, version {version}", fsf_notice
    )


def _make_creative_commons_templates(
    code: str, name: str, category: str
) -> list[Template]:
    texts = (
        f"Licensed under CC {code} 4.0",
        f"under a Creative Commons {name} 4.0 International License",
    )
    return _make_templates(f"CC-{code}-4.0", category, *texts)


# Wording from the licenses' own texts and standard notices.
TEMPLATES = (
    *_make_templates(
        "MIT",
        "permissive",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    *_make_templates(
        "Apache-2.0",
        "permissive",
        "under the Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
    ),
    *_make_templates(
        "BSD-2-Clause",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    *_make_templates(
        "BSD-3-Clause",
        "permissive",
        "nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission",
    ),
    *_make_templates(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    *_make_templates(
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *_make_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_make_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_make_gnu_templates("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_make_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_make_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_make_creative_commons_templates("BY", "Attribution", "permissive"),
    *_make_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_make_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    *_make_templates("CC0-1.0", "public domain", "CC0 1.0 Universal"),
    *_make_templates(
        "Unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    *_make_templates("Reserved", "restricted", "All rights reserved"),
)
