"""Default templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its label. A fuzzy match must contain the exact word sequence in `required`."""

    label: str
    text: str
    required: str = ""


# Phrases that explicitly name a licence. Only exact matches count.
LICENSE_PHRASES = tuple(
    Template(label, phrase, required=phrase)
    for label, phrase in (
        ("mit", "under the mit license"),
        ("apache-2", "apache license version 2"),
        ("cc-by-nc", "cc by nc"),
    )
)

# Standard wording from public licences and their notices.
LICENSE_NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License",
        required="Apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        required="Mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        Template(label, wording.format(name), required=name)
        for label, name in (
            ("gpl", "GNU General Public"),
            ("lgpl", "GNU Lesser General Public"),
            ("agpl", "GNU Affero General Public"),
        )
        for wording in (
            "licensed under the {} License",
            "you can redistribute it and/or modify it under the terms of the {} License as published by the Free"
            " Software Foundation",
        )
    ),
    *(
        Template(
            label,
            f"licensed under a Creative Commons {terms} International License",
            required=terms,
        )
        for label, terms in (
            ("cc-by", "Attribution 4.0"),
            ("cc-by-sa", "Attribution-ShareAlike 4.0"),
            ("cc-by-nd", "Attribution-NoDerivatives 4.0"),
            ("cc-by-nc", "Attribution-NonCommercial 4.0"),
        )
    ),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("all-rights-reserved", "All rights reserved"),
)
