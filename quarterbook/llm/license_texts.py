"""Labelled license names and notice templates used for license detection."""

# Phrases that identify a license wherever their words appear consecutively.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# Excerpts from published license texts and their standard notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "See the License for the specific language governing permissions and limitations under the"
        " License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gfdl", "under the terms of the GNU Free Documentation License"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
