"""Reference notices and license text excerpts used to detect common licenses."""

from typing import NamedTuple

# Ordered from least to most restrictive for use as training data.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class Template(NamedTuple):
    """A license excerpt of at least two words. `terms` is one of `LICENSE_CATEGORIES`."""

    license: str
    terms: str
    text: str


_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation, either version {} of the License"
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)


def _gnu_notices(name: str, version: str) -> tuple[str, ...]:
    return f"GNU {name} Public License, version {version}", _GNU_HEADER.format(
        name, version
    )


def _creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return f"CC {code} 4.0", f"Creative Commons {name} 4.0"


_LICENSE_TEXTS = {
    ("CC0-1.0", "public_domain"): ("CC0 1.0 Universal",),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", "permissive"): (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "permissive"): ("Apache License, Version 2.0",),
    ("BSD-2-Clause", "permissive"): (_BSD_CONDITIONS,),
    ("BSD-3-Clause", "permissive"): (_BSD_CONDITIONS + _BSD_ENDORSEMENT,),
    ("ISC", "permissive"): (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("CC-BY-4.0", "permissive"): _creative_commons_notices("BY", "Attribution"),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    ("GPL-2.0", "copyleft"): _gnu_notices("General", "2"),
    ("GPL-3.0", "copyleft"): _gnu_notices("General", "3"),
    ("LGPL-2.1", "copyleft"): _gnu_notices("Lesser General", "2.1"),
    ("LGPL-3.0", "copyleft"): _gnu_notices("Lesser General", "3"),
    ("AGPL-3.0", "copyleft"): _gnu_notices("Affero General", "3"),
    ("CC-BY-SA-4.0", "copyleft"): _creative_commons_notices(
        "BY-SA", "Attribution-ShareAlike"
    ),
    ("CC-BY-ND-4.0", "no_derivatives"): _creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    ("CC-BY-NC-4.0", "non_commercial"): _creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    ("CC-BY-NC-SA-4.0", "non_commercial"): _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    ("CC-BY-NC-ND-4.0", "non_commercial"): _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
}

TEMPLATES = (
    *(
        Template(name, category, text)
        for (name, category), texts in _LICENSE_TEXTS.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ),
    Template("All-Rights-Reserved", "reserved", "All rights reserved."),
)
