"""License text templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A labeled license text. Words in [brackets] distinguish it from similar licenses and must match exactly.

    An ``exact`` template must match word for word.
    """

    label: str
    text: str
    exact: bool = False


BASE_PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)

# Official name and version of each GNU license by label, followed by the standard notice they all recommend.
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the [{}] as published by the Free "
    "Software Foundation, either [version {}] of the License, or (at your option) any later version."
)

# Full name of each Creative Commons license by label. The label is also the license's short name.
_CREATIVE_COMMONS_LICENSES = {
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Names and opening sentences of widely used public licenses.
LICENSE_NOTICES = (
    Template("apache-2.0", "[Apache License, Version 2.0]"),
    Template(
        "apache-2.0",
        'Licensed under the [Apache License], Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "Permission is hereby granted, [free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "bsd",
        "Redistribution and use in [source and binary forms], with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and [unencumbered software] released into the public domain.",
    ),
    Template("cc0-1.0", "[CC0 1.0 Universal]"),
    *[
        Template(label, _GNU_NOTICE.format(*name_version))
        for label, name_version in _GNU_LICENSES.items()
    ],
    *[
        Template(label, "[{}, version {}]".format(*name_version))
        for label, name_version in _GNU_LICENSES.items()
    ],
    *[Template(label, f"[{label}]") for label in _CREATIVE_COMMONS_LICENSES],
    *[
        Template(label, f"Creative Commons [{name}]")
        for label, name in _CREATIVE_COMMONS_LICENSES.items()
    ],
)
