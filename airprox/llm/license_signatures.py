"""Signatures of licenses, in the order in which they take precedence.

A line without indentation is a keyword; the signatures below it are only tried
on texts that contain it. They give the kind of evidence, the license and a
regular expression over the text's words in lower case, with one space between
words and none for punctuation ("Apache-2.0" reads "apache 2 0"). The kinds, from
the strongest: an identifier or address, a sentence of the license or its notice,
and a name.
"""

from __future__ import annotations

from typing import NamedTuple

KINDS = ("identifier", "sentence", "name", "phrase")


class Signature(NamedTuple):
    rule: int
    kind: int
    label: str
    pattern: str


SIGNATURES = r"""
apache
  identifier apache-2.0 spdx license identifier apache 2 0
  identifier apache-1.1 spdx license identifier apache 1 1
  identifier apache-1.0 spdx license identifier apache 1 0
  identifier apache-2.0 apache org licenses license 2 0(?: txt| html)?
  identifier apache-1.1 apache org licenses license 1 1
  sentence apache-2.0 licensed under the apache licen[cs]e(?: version)? v?2(?: 0)?
  sentence apache-1.1 this product includes software developed by the apache (?:software foundation|group)
  name apache-2.0 apache (?:software |public )?(?:licen[cs]e )?(?:version |v )?v?2(?: 0)?(?: licen[cs]e)?
  name apache-1.1 apache (?:software )?(?:licen[cs]e )?(?:version |v )?1 1
  name apache-1.0 apache (?:software )?(?:licen[cs]e )?(?:version |v )?1 0
  name apache apache (?:software |public )?licen[cs]e
gpl
  identifier gpl-1.0 spdx license identifier gpl 1 0(?: only| or later)?
  identifier gpl-2.0 spdx license identifier gpl 2 0(?: only)?
  identifier gpl-2.0-or-later spdx license identifier gpl 2 0 or later
  identifier gpl-3.0 spdx license identifier gpl 3 0(?: only)?
  identifier gpl-3.0-or-later spdx license identifier gpl 3 0 or later
  identifier lgpl-2.0 spdx license identifier lgpl 2 0(?: only| or later)?
  identifier lgpl-2.1 spdx license identifier lgpl 2 1(?: only| or later)?
  identifier lgpl-3.0 spdx license identifier lgpl 3 0(?: only| or later)?
  identifier agpl-3.0 spdx license identifier agpl 3 0(?: only| or later)?
  identifier gpl-2.0 gnu org licenses (?:old licenses )?gpl 2 0
  identifier gpl-3.0 gnu org licenses gpl 3 0
  identifier gpl gnu org (?:licenses|copyleft) gpl(?: html| txt)?
  identifier lgpl gnu org (?:licenses|copyleft) (?:old licenses )?lgpl(?: \d \d)?
  identifier agpl gnu org licenses agpl(?: \d \d)?
  name lgpl-2.1 lgpl ?(?:licen[cs]e )?(?:version |v )?v?2 1
  name lgpl-3.0 lgpl ?(?:licen[cs]e )?(?:version |v )?v?3(?: 0)?
  name agpl-3.0 agpl ?(?:licen[cs]e )?(?:version |v )?v?3(?: 0)?
  name gpl-2.0 (?:gnu )?gpl ?(?:licen[cs]e )?(?:version |v )?v?2(?: 0)?
  name gpl-3.0 (?:gnu )?gpl ?(?:licen[cs]e )?(?:version |v )?v?3(?: 0)?
  name lgpl (?:gnu )?lgpl
  name agpl (?:gnu )?agpl
  name gpl gnu gpl
general public licen
  sentence gpl-2.0-or-later gnu general public licen[cs]e as published by the free software foundation either version 2 of the licen[cs]e or(?: at your option)? any later version
  sentence gpl-3.0-or-later gnu general public licen[cs]e as published by the free software foundation either version 3 of the licen[cs]e or(?: at your option)? any later version
  sentence gpl you should have received a copy of the gnu general public licen[cs]e
  name gpl-1.0 (?:gnu )?general public licen[cs]e(?: version| v)? v?1(?: 0)?
  name gpl-2.0 (?:gnu )?general public licen[cs]e(?: version| v)? v?2(?: 0)?
  name gpl-3.0 (?:gnu )?general public licen[cs]e(?: version| v)? v?3(?: 0)?
  name gpl gnu general public licen[cs]e
lesser general public
  sentence lgpl you should have received a copy of the gnu lesser general public licen[cs]e
  name lgpl-2.1 (?:gnu )?lesser general public licen[cs]e(?: version| v)? v?2 1
  name lgpl-3.0 (?:gnu )?lesser general public licen[cs]e(?: version| v)? v?3(?: 0)?
  name lgpl (?:gnu )?lesser general public licen[cs]e
library general public
  name lgpl-2.0 (?:gnu )?library general public licen[cs]e(?: version 2(?: 0)?)?
affero
  sentence agpl you should have received a copy of the gnu affero general public licen[cs]e
  name agpl-3.0 (?:gnu )?affero general public licen[cs]e(?: version| v)? v?3(?: 0)?
  name agpl-1.0 affero general public licen[cs]e(?: version| v)? v?1(?: 0)?
  name agpl (?:gnu )?affero general public licen[cs]e
free documentation
  sentence gfdl permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e
  name gfdl-1.2 (?:gnu )?free documentation licen[cs]e(?: version| v)? 1 2
  name gfdl-1.3 (?:gnu )?free documentation licen[cs]e(?: version| v)? 1 3
  name gfdl (?:gnu )?free documentation licen[cs]e
gfdl
  identifier gfdl spdx license identifier gfdl 1 \d
  name gfdl gfdl(?: 1 \d)?
mit
  identifier mit spdx license identifier mit
  identifier mit-0 spdx license identifier mit 0
  identifier mit opensource org licen[cs]es? mit
  name mit (?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?
  name mit-0 mit no attribution
  name mit mit(?: x11| expat)? (?:open source )?licen[cs]e
  name mit licen[cs]e mit
hereby granted
  sentence mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
expat
  name mit expat licen[cs]e
x11
  identifier x11 spdx license identifier x11
  name x11 x11 licen[cs]e
bsd
  identifier bsd-2-clause spdx license identifier bsd 2 clause
  identifier bsd-3-clause spdx license identifier bsd 3 clause
  identifier bsd-4-clause spdx license identifier bsd 4 clause
  identifier 0bsd spdx license identifier 0bsd
  identifier bsd-2-clause opensource org licen[cs]es? bsd 2 clause
  identifier bsd-3-clause opensource org licen[cs]es? bsd 3 clause
  name bsd-2-clause (?:(?:simplified|freebsd) bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[cs]e)?
  name bsd-3-clause (?:(?:new|modified|revised) bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[cs]e)?
  name bsd-4-clause (?:(?:original|old) bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[cs]e)?
  name 0bsd (?:zero clause bsd|0bsd|bsd 0 clause)(?: licen[cs]e)?
  name bsd bsd(?: style| type)? licen[cs]e
redistributions
  sentence bsd redistributions of source code must retain the above copyright notice
  sentence bsd redistributions in binary form must reproduce the above copyright notice
neither the name
  sentence bsd-3-clause neither the name of .{1,120}? nor the names of its contributors may be used to endorse or promote products
advertising materials
  sentence bsd-4-clause all advertising materials mentioning features or use of this software must display
mozilla
  identifier mpl-2.0 mozilla org mpl 2 0
  identifier mpl-1.1 mozilla org mpl (?:mpl )?1 1
  sentence mpl-2.0 subject to the terms of the mozilla public licen[cs]e v 2 0
  sentence mpl-1.1 contents of this file are subject to the mozilla public licen[cs]e(?: version)? 1 1
  name mpl-2.0 mozilla public licen[cs]e(?: version| v)? v?2(?: 0)?
  name mpl-1.1 mozilla public licen[cs]e(?: version| v)? v?1 1
  name mpl-1.0 mozilla public licen[cs]e(?: version| v)? v?1 0
  name mpl mozilla public licen[cs]e
mpl
  identifier mpl-2.0 spdx license identifier mpl 2 0
  identifier mpl-1.1 spdx license identifier mpl 1 1
  name mpl-2.0 mpl(?: version| v)? v?2(?: 0)?
  name mpl-1.1 mpl(?: version| v)? v?1 1
eclipse
  identifier epl-1.0 eclipse org legal epl v10
  identifier epl-2.0 eclipse org legal epl (?:v20|2 0)
  sentence epl-1.0 made available under the terms of the eclipse public licen[cs]e v1 0
  name epl-1.0 eclipse public licen[cs]e(?: version| v)? v?1(?: 0)?
  name epl-2.0 eclipse public licen[cs]e(?: version| v)? v?2(?: 0)?
  name edl-1.0 eclipse distribution licen[cs]e(?: version| v)? v?1(?: 0)?
  name epl eclipse public licen[cs]e
epl
  identifier epl-1.0 spdx license identifier epl 1 0
  identifier epl-2.0 spdx license identifier epl 2 0
cc by
  identifier cc-by-4.0 spdx license identifier cc by 4 0
  identifier cc-by-sa-4.0 spdx license identifier cc by sa 4 0
  name cc-by-nc-nd cc by nc nd(?: \d \d)?
  name cc-by-nc-sa cc by nc sa(?: \d \d)?
  name cc-by-nc cc by nc(?: \d \d)?
  name cc-by-nd cc by nd(?: \d \d)?
  name cc-by-sa cc by sa(?: \d \d)?
creativecommons
  identifier cc-by creativecommons org licen[cs]es by \d \d
  identifier cc-by-sa creativecommons org licen[cs]es by sa \d \d
  identifier cc-by-nc creativecommons org licen[cs]es by nc \d \d
  identifier cc-by-nd creativecommons org licen[cs]es by nd \d \d
  identifier cc-by-nc-sa creativecommons org licen[cs]es by nc sa \d \d
  identifier cc-by-nc-nd creativecommons org licen[cs]es by nc nd \d \d
  identifier cc0-1.0 creativecommons org publicdomain zero 1 0
  identifier public-domain creativecommons org publicdomain mark 1 0
creative commons
  name cc-by-nc-sa creative commons attribution non ?commercial share ?alike(?: \d \d)?
  name cc-by-nc-nd creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?
  name cc-by-nc creative commons attribution non ?commercial(?: \d \d)?
  name cc-by-sa creative commons attribution share ?alike(?: \d \d)?
  name cc-by-nd creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?
  name cc-by creative commons attribution(?: \d \d)?
  name cc0-1.0 creative commons (?:zero|cc0|public domain dedication)
  name creative-commons (?:under|by|with) a creative commons(?: \w+){0,3} licen[cs]e
cc0
  identifier cc0-1.0 spdx license identifier cc0 1 0
  name cc0-1.0 cc0(?: 1 0)?(?: universal)?
public domain
  sentence unlicense this is free and unencumbered software released into the public domain
  sentence public-domain (?:released|placed|dedicated) (?:in|into|to) the public domain
  sentence public-domain (?:is|are) in the public domain
  name pddl-1.0 (?:odc )?public domain dedication and licen[cs]e
unlicense
  identifier unlicense spdx license identifier unlicense
  identifier unlicense unlicense org
  name unlicense the unlicense
isc
  identifier isc spdx license identifier isc
  name isc isc licen[cs]e
with or without fee
  sentence isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
zlib
  identifier zlib spdx license identifier zlib
  name zlib zlib(?: libpng)? licen[cs]e
altered source versions
  sentence zlib altered source versions must be plainly marked as such
libpng
  identifier libpng spdx license identifier libpng(?: 2 0)?
  name libpng libpng licen[cs]e
boost
  identifier bsl-1.0 boost org license 1 0(?: txt)?
  sentence bsl-1.0 distributed under the boost software licen[cs]e version 1 0
  name bsl-1.0 boost software licen[cs]e(?: version)?(?: 1 0)?
bsl 1 0
  identifier bsl-1.0 spdx license identifier bsl 1 0
business source
  name busl-1.1 business source licen[cs]e(?: 1 1)?
busl
  identifier busl-1.1 spdx license identifier busl 1 1
artistic
  identifier artistic-2.0 spdx license identifier artistic 2 0
  identifier artistic-1.0 spdx license identifier artistic 1 0
  sentence perl same terms as perl(?: \d)? itself .{0,60}?artistic licen[cs]e
  name artistic-2.0 artistic licen[cs]e(?: version)? 2(?: 0)?
  name artistic-1.0 (?:perl |clarified )?artistic licen[cs]e
as perl
  sentence perl (?:under )?the same terms as perl(?: \d)?(?: itself)?
python software foundation
  name psf-2.0 python software foundation licen[cs]e(?: version)?(?: 2)?
psf
  identifier psf-2.0 spdx license identifier psf 2 0
  name psf-2.0 psf licen[cs]e
php licen
  sentence php-3.01 subject to version 3 01? of the php licen[cs]e
  name php-3.01 php licen[cs]e(?: version| v)?(?: 3 01?)?
ruby
  identifier ruby spdx license identifier ruby
  name ruby ruby licen[cs]e
common development and distribution
  name cddl-1.1 common development and distribution licen[cs]e(?: version| v)? 1 1
  name cddl-1.0 common development and distribution licen[cs]e(?: version| v)?(?: 1 0)?
cddl
  identifier cddl-1.0 spdx license identifier cddl 1 0
  identifier cddl-1.1 spdx license identifier cddl 1 1
  name cddl-1.0 cddl(?: version| v)?(?: 1 0)?
common public licen
  name cpl-1.0 common public licen[cs]e(?: version| v)?(?: 1 0)?
european union public
  name eupl-1.2 european union public licen[cs]e(?: version| v)? v?1 2
  name eupl-1.1 european union public licen[cs]e(?: version| v)?(?: v?1 1)?
eupl
  identifier eupl-1.2 spdx license identifier eupl 1 2
  name eupl-1.2 eupl(?: version| v)? v?1 2
  name eupl-1.1 eupl(?: version| v)?(?: v?1 1)?
cecill
  identifier cecill-2.1 spdx license identifier cecill 2 1
  name cecill-b cecill b(?: licen[cs]e)?
  name cecill-c cecill c(?: licen[cs]e)?
  name cecill cecill(?: free software)?(?: licen[cs]e)?
microsoft
  name ms-pl microsoft public licen[cs]e
  name ms-rl microsoft reciprocal licen[cs]e
ms pl
  identifier ms-pl spdx license identifier ms pl
  name ms-pl ms pl
open font
  sentence ofl-1.1 licensed under the sil open font licen[cs]e(?: version)? 1 1
  name ofl-1.1 (?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?
ofl
  identifier ofl-1.1 spdx license identifier ofl 1 1
  identifier ofl-1.1 scripts sil org ofl
academic free
  name afl-3.0 academic free licen[cs]e(?: version| v)? v?3 0
  name afl academic free licen[cs]e(?: version| v)?(?: \d \d)?
open software licen
  name osl-3.0 open software licen[cs]e(?: version| v)?(?: v?3 0)?
open database
  name odbl-1.0 open (?:data commons )?open database licen[cs]e
  name odbl-1.0 open database licen[cs]e(?: version| v)?(?: v?1 0)?
odbl
  identifier odbl-1.0 spdx license identifier odbl 1 0
  name odbl-1.0 odbl(?: 1 0)?
open data commons
  name odc-by open data commons attribution licen[cs]e
open government
  name ogl-uk-3.0 open government licen[cs]e(?: version| v)? v?3 0
  name ogl open government licen[cs]e
w3c
  identifier w3c spdx license identifier w3c
  name w3c w3c software (?:notice and )?(?:document )?licen[cs]e
do what the fuck
  name wtfpl do what the fuck you want to public licen[cs]e
wtfpl
  identifier wtfpl spdx license identifier wtfpl
  name wtfpl wtfpl
beerware
  name beerware (?:the )?beerware licen[cs]e
openssl
  identifier openssl spdx license identifier openssl
  sentence openssl this product includes software developed by the openssl project
  name openssl openssl licen[cs]e
unicode
  name unicode-dfs unicode (?:inc )?licen[cs]e agreement data files and software
ncsa
  name ncsa (?:university of illinois )?ncsa open source licen[cs]e
postgresql
  name postgresql postgresql licen[cs]e
server side public
  name sspl-1.0 server side public licen[cs]e(?: version)?(?: 1)?
elastic
  name elastic-2.0 elastic licen[cs]e(?: version)? 2(?: 0)?
openrail
  name openrail (?:bigscience |creativeml )?openrail(?: m)?(?: licen[cs]e)?
proprietary
  sentence proprietary proprietary and confidential
  sentence proprietary this (?:software|document|material) is (?:the )?(?:confidential and )?proprietary
all rights
  sentence proprietary unauthori[sz]ed (?:copying|use|reproduction) .{1,100}?prohibited all rights reserved
without permission
  sentence no-reuse may not be (?:copied|reproduced|reused|republished)(?: \w+){0,8}? without permission
prior written permission
  sentence no-reuse no part of this (?:publication|book|work|document) may be reproduced .{1,400}?prior written permission
non commercial
  sentence non-commercial for non commercial (?:use|purposes) only
personal use only
  sentence non-commercial for (?:your )?personal use only
"""

#: Phrases that always count, whatever surrounds them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def signatures() -> dict[str, list[Signature]]:
    """The signatures by keyword, phrases included, numbered in order."""
    found: dict[str, list[Signature]] = {}
    keyword, rule = "", 0
    for line in SIGNATURES.strip().splitlines():
        if line.startswith(" "):
            kind, label, pattern = line.split(maxsplit=2)
            found[keyword].append(Signature(rule, KINDS.index(kind), label, pattern))
            rule += 1
        else:
            keyword = line
            found[keyword] = []
    for phrase, label in PHRASES.items():
        found.setdefault(phrase, []).append(Signature(rule, KINDS.index("phrase"), label, phrase))
        rule += 1
    return found
