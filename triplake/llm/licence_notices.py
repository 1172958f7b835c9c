"""Common licence notices, used as training data for the licence classifier."""

# Sentence templates that declare a licence by name.
NAME_TEMPLATES = (
    "{}",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "The text is available under the {}; additional terms may apply.",
)
# Sentence templates that declare a licence by short identifier.
TAG_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under {}.",
    "License: {}",
)

# Common names for each licence family.
LICENCE_NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
    ),
    "apache": ("Apache License", "Apache License, Version 2.0", "Apache 2.0 license"),
    "bsd": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-style license",
    ),
    "cc-by": (
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial License",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivs License",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike License",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "gpl": (
        "GNU GPL",
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 2.1",
    ),
    "mit": ("MIT License", "MIT Licence"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, version 2.0"),
    "public-domain": ("CC0 1.0 Universal Public Domain Dedication", "Unlicense"),
}
# SPDX identifiers for each licence family.
SPDX_TAGS = {
    "agpl": ("AGPL-3.0",),
    "apache": ("Apache-2.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": ("CC-BY-3.0", "CC-BY-4.0"),
    "cc-by-nc": ("CC-BY-NC-3.0", "CC-BY-NC-4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-SA-4.0"),
    "cc-by-nd": ("CC-BY-ND-3.0", "CC-BY-ND-4.0"),
    "cc-by-sa": ("CC-BY-SA-3.0", "CC-BY-SA-4.0"),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT",),
    "mpl": ("MPL-2.0",),
    "public-domain": ("CC0-1.0",),
}
# Distinctive sentences from each family's standard notice.
NOTICES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Licences outside the families above, used as examples of the "unknown" class.
OTHER_LICENCE_NAMES = (
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "ISC License",
    "Microsoft Public License",
    "Open Database License",
    "Open Government Licence, version 3",
    "SIL Open Font License",
    "zlib License",
)
# Synthetic training sentences that use licence vocabulary but do not grant a licence.
HARD_NEGATIVE_SENTENCES = (
    "All seats in this row are reserved, and the rights of passengers are listed at the door.",
    "An Apache helicopter landed near the gnu enclosure.",
    "Her driver's license was renewed in May.",
    "Permission to land was granted free of charge.",
    "She studied at MIT and later worked for Mozilla.",
    "The commons are open to the general public for creative work.",
    "The prisoner was released under the terms of the treaty.",
    "The pub lost its licence last year.",
    "This work is not finished, and version 2.0 of the software is not available.",
    "You can modify the text of this file without the program.",
)


def templates() -> dict[str, list[str]]:
    """Return all known notice variants, keyed by licence family."""
    return {
        family: [
            *(
                fmt.format(name)
                for name in LICENCE_NAMES.get(family, ())
                for fmt in NAME_TEMPLATES
            ),
            *(
                fmt.format(tag)
                for tag in SPDX_TAGS.get(family, ())
                for fmt in TAG_TEMPLATES
            ),
            *NOTICES.get(family, ()),
        ]
        for family in sorted({*LICENCE_NAMES, *SPDX_TAGS, *NOTICES})
    }
