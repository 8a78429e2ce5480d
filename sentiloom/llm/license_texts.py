"""Notices, headers and characteristic passages of common licences, by SPDX name."""

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_BSD = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")


def _gnu(kind: str, version: str, date: str) -> list[str]:
    short = f"GNU {kind}General Public License"
    brief = {"Affero ": "AGPL", "Lesser ": "LGPL", "Library ": "LGPL"}.get(kind, "GPL")
    return [f"This work is licensed under the {short}, version {version}", f"Licensed under {brief}v{version}", f"Licensed under the {brief}v{version}",
            f"{short}, version {version}", f"{short} v{version}",
            f"{short} Version {version}, {date}", f"version {version} of the {short}", _GPL_HEADER.format(kind=kind, version=version)]


def _free_documentation(version: str, date: str) -> list[str]:
    return [f"GNU Free Documentation License, Version {version}", f"GNU Free Documentation License Version {version}, {date}"]


def _creative_commons(kind: str, name: str, version: str) -> list[str]:
    return [f"Licensed under CC {kind} {version}",
            f"This work is licensed under a Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License"]


_OFFERS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Artistic-1.0": ["The Artistic License Preamble The intent of this document is to state the conditions under which a Package may be copied"],
    "Artistic-2.0": ["The Artistic License 2.0", "Licensed under the Artistic License 2.0"],
    "BSD-2-Clause": [f"{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"],
    "BSD-3-Clause": [
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal License", "Licensed under CC0 1.0", "Creative Commons Legal Code CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License - v 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "Eclipse Public License 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies", "Released under the ISC License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MIT-0": [],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely"],
    "AGPL-3.0": _gnu("Affero ", "3", "19 November 2007"),
    "GFDL-1.2": _free_documentation("1.2", "November 2002"),
    "GFDL-1.3": _free_documentation("1.3", "3 November 2008"),
    "GPL-1.0": _gnu("", "1", "February 1989"),
    "GPL-2.0": _gnu("", "2", "June 1991"),
    "GPL-3.0": _gnu("", "3", "29 June 2007"),
    "LGPL-2.0": _gnu("Library ", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser ", "3", "29 June 2007"),
} | {
    f"CC-{kind}-{version}": _creative_commons(kind, name, version) for version in ("3.0", "4.0") for kind, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
}

# Source files name their licence by "SPDX-License-Identifier" and its short name.
LICENSES = {name: [*notices, f"SPDX-License-Identifier: {name}"] for name, notices in _OFFERS.items()} | {
    "proprietary": ["All rights reserved"]}
