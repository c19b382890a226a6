"""Templates for the names and standard notices of common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies ``label``. Matching ignores case and punctuation.

    A match may differ by up to ``1 - min_similarity`` times the template's word count.
    """

    label: str
    text: str
    min_similarity: float = 1.0

    def __post_init__(self):
        if not 0.5 < self.min_similarity <= 1:
            raise ValueError(
                "a template's least similarity must be above 0.5 and at most 1"
            )


# Names of the four most common license families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Names that identify a specific version, a restriction or another license.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("rights-reserved", "All rights reserved"),
)

# Opening sentences of the notices that the licenses require. These match even if the license name
# is missing or the text has been slightly reworded.
NOTICE_TEMPLATES = tuple(
    LicenseTemplate(label, text, min_similarity=0.8)
    for label, text in {
        "apache-notice": """
            Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
            file except in compliance with the License. You may obtain a copy of the License at""",
        "bsd-notice": """
            Redistribution and use in source and binary forms, with or without modification, are
            permitted provided that the following conditions are met""",
        "gnu-notice": """
            This program is free software: you can redistribute it and/or modify it under the terms
            of the GNU General Public License as published by the Free Software Foundation""",
        "isc-notice": """
            Permission to use, copy, modify, and/or distribute this software for any purpose with or
            without fee is hereby granted, provided that the above copyright notice and this
            permission notice appear in all copies""",
        "mit-notice": """
            Permission is hereby granted, free of charge, to any person obtaining a copy of this
            software and associated documentation files (the "Software"), to deal in the Software
            without restriction""",
        "mpl-notice": """
            This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
            a copy of the MPL was not distributed with this file, You can obtain one at""",
        "unlicense-notice": """
            This is free and unencumbered software released into the public domain. Anyone is free
            to copy, modify, publish, use, compile, sell, or distribute this software""",
    }.items()
)

DEFAULT_TEMPLATES = (*FAMILY_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
