"""Notice templates for the licence scan. Phrases in braces are required for a match."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice and its label. For `base` templates, match counts and positions are also reported."""

    label: str
    text: str
    base: bool = False


# Three generic base phrases, followed by the standard notices of common public licences.
LICENSE_TEMPLATES = (
    LicenseTemplate("cc-by", "{CC BY}", base=True),
    LicenseTemplate("gpl", "{General Public License}", base=True),
    LicenseTemplate("reserved", "{All rights reserved}", base=True),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the {Apache License}, {Version 2.0} (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("mit", "Released under the {MIT License}."),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and {associated documentation files}",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "gpl-2.0",
        "This work is licensed under the {GNU General Public License}, {version 2}",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "This work is licensed under the {GNU General Public License}, {version 3}",
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License, or (at your option) any later version",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License, or (at your option) any later version",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU {Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the GNU {Affero General Public License}"
    ),
    LicenseTemplate("gfdl", "under the terms of the {GNU Free Documentation License}"),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    LicenseTemplate(
        "epl", "made available under the terms of the {Eclipse Public License}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenseTemplate(
        "cc-by",
        "licensed under a {Creative Commons Attribution} 4.0 International License",
    ),
    LicenseTemplate("cc-by-sa", "Licensed under {CC BY-SA} 4.0."),
    LicenseTemplate(
        "cc-by-sa", "licensed under a Creative Commons {Attribution-ShareAlike} License"
    ),
    LicenseTemplate("cc-by-nc", "Licensed under {CC BY-NC} 4.0."),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons {Attribution-NonCommercial} License",
    ),
    LicenseTemplate("cc-by-nd", "Licensed under {CC BY-ND} 4.0."),
    LicenseTemplate(
        "cc-by-nd",
        "licensed under a Creative Commons {Attribution-NoDerivatives} License",
    ),
    LicenseTemplate("cc-by-nc-sa", "Licensed under {CC BY-NC-SA} 4.0."),
    LicenseTemplate("cc-by-nc-nd", "Licensed under {CC BY-NC-ND} 4.0."),
)
