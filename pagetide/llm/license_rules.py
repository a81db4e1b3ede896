"""License detection rules based on identifiers, names, URLs and distinctive license text.

Each rule is a label and a regular expression matched against lowercased words joined by single
spaces, so "GPL-2.0" is normalized to "gpl 2 0". Angle brackets mark the rule's keyword: a literal
word or phrase prefix required for a match. A tilde matches an optional "version" or "v". Rules are
listed in priority order, and the label "-" marks false positives that resemble a license grant.

License text patterns are quoted from the published licenses they identify.
"""

FALSE_POSITIVE_RULES = r"""
-  not (?:\w+ )?under the (?:gnu )?<gpl>(?:v\d| ~\d(?: 0)?)?
-  not (?:\w+ )?under the <mit licen>[cs]e
-  not (?:\w+ )?under the <apache licen>[cs]e(?: ~\d(?: \d)?)?
-  not (?:\w+ )?under an? <creative commons> licen[cs]e
-  not (?:yet )?in the <public domain>
-  (?:in)?compatible with the (?:gnu )?<gpl>(?:v\d| ~\d(?: 0)?)?
-  <gpl>(?:v\d)? (?:in)?compatible
"""

LICENSE_TEXT_RULES = r"""
mit  <permission is hereby granted> free of charge to any person obtaining a copy of this software
mit  the above copyright notice and this <permission notice shall be included> in all copies
bsl-1  free of charge to any person or <organization obtaining a copy> of the software
ncsa  to <deal with the software> without restriction
ofl-1.1  to any person obtaining a copy of the <font software>
unicode  to any person obtaining a copy of (?:the unicode )?<data files and any associated>
upl-1  subject to the <condition set forth below> permission is hereby granted
isc  permission to use copy modify and(?: or)? <distribute this software for any purpose> with or
postgresql  for any purpose without fee and <without a written agreement> is hereby granted
hpnd  and its <documentation for any purpose> and without fee is hereby granted
x11  the name of the <x consortium> shall not be used in advertising
bsd-4-clause  all <advertising materials mentioning> features or use of this software
bsd-3-clause  may (?:not )?be used to <endorse or promote products> derived from this software
bsd-3-clause-clear  no express or <implied licenses to any party> s patent rights are granted
bsd  <redistribution and use in source> and binary forms with or without modification
apache-2  licensed to the <apache software foundation> asf under one or more contributor
apache-2  for use reproduction and distribution as <defined by sections 1 through 9>
gpl-3  the gnu general public license is a free <copyleft license> for software
gpl-2  by contrast the <gnu general public license is intended> to guarantee your freedom
lgpl-3  lesser general public license <incorporates the terms> and conditions of version 3
lgpl-2.1  the lesser general public license applies to some <specially designated> software
agpl-3  cooperation with the community in the case of <network server software>
gfdl  with no <invariant sections> no front cover texts and no back cover texts
gfdl  to make a manual <textbook or other> functional and useful document free
mpl-2  this <source code form> is subject to the terms of the mozilla public license(?: v 2 0)?
mpl-2  if a copy of the <mpl was not distributed> with this file
cddl  include this <cddl header> in each file
zlib  <altered source versions> must be plainly marked as such
zlib  the origin of this software <must not be misrepresented>
unlicense  this is free and <unencumbered software> released into the public domain
beerware  you can <buy me a beer> in return
json  the software shall be <used for good not evil>
artistic  under the same terms as <perl> (?:5 )?itself
openssl  software developed by the <openssl project> for use in the openssl toolkit
fsfap  are permitted in any medium <without royalty> provided the copyright notice
fsful  gives <unlimited permission to copy> (?:and or )?distribute
blessing  in place of a legal notice <here is a blessing>
ijg  based in part on the work of the <independent jpeg group>
cc0  has <waived all copyright> and related or neighbou?ring rights
ogl  contains <public sector information> licensed under the open government licence
"""

URL_RULES = r"""
cc-by-nc-nd  <creativecommons> org licenses by (?:nc nd|nd nc)
cc-by-nc-sa  <creativecommons> org licenses by nc sa
cc-by-nc  <creativecommons> org licenses by nc
cc-by-nd  <creativecommons> org licenses by nd
cc-by-sa  <creativecommons> org licenses by sa
cc-by  <creativecommons> org licenses by
cc0  <creativecommons> org publicdomain zero
public-domain  <creativecommons> org (?:publicdomain mark|licenses publicdomain)
apache-2  <apache org licenses> license 2 0
agpl-3  <gnu org licenses> agpl(?: 3 0)?
lgpl-3  <gnu org licenses> lgpl 3 0
lgpl-2.1  <gnu org licenses> (?:old licenses )?lgpl 2 1
lgpl  <gnu org> (?:licenses|copyleft) (?:lgpl|lesser)
gpl-3  <gnu org licenses> gpl 3 0
gpl-2  <gnu org licenses> (?:old licenses )?gpl 2 0
gpl  <gnu org> (?:licenses|copyleft) gpl
gfdl  <gnu org> (?:licenses|copyleft) fdl
mit  <opensource org> licenses? mit
isc  <opensource org> licenses? isc
bsd-3-clause  <opensource org> licenses? bsd 3 clause
bsd-2-clause  <opensource org> licenses? bsd (?:2 clause|license)
mpl-2  <mozilla org> (?:en us )?mpl 2 0
epl-2  <eclipse org legal> epl (?:2 0|v20)
epl-1  <eclipse org legal> epl v10
bsl-1  <boost org license> 1 0
unlicense  <unlicense org>
ofl-1.1  <scripts sil org> ofl
odbl  <opendatacommons> org licenses odbl
odc-by  <opendatacommons> org licenses by
pddl  <opendatacommons> org licenses pddl
ogl  <nationalarchives> gov uk doc open government licence
polyform  <polyformproject> org licenses
blueoak-1  <blueoakcouncil> org license 1 0 0
w3c  <w3 org> consortium legal (?:\d+ )?copyright software
"""

NAME_RULES = r"""
mit-0  <spdx license identifier> mit 0
mit  <spdx license identifier> mit
isc  <spdx license identifier> isc
zlib  <spdx license identifier> zlib
unlicense  <spdx license identifier> unlicense
mit-0  <mit no attribution>
mit  under (?:the terms of )?(?:the|an?) <mit licen>[cs]e
mit  <mit licen>[cs]e mit
mit  <expat licen>[cs]e
mit  unter der <mit lizenz>
mit  sous (?:la )?<licence mit>
mit  bajo (?:la )?<licencia mit>
x11  <x11 licen>[cs]e
apache-2  <apache> (?:software )?licen[cs]e ~2(?: 0)?
apache-2  <apache> ~2 0(?! \d)(?: licen[cs]ed?)?
apache-2  <apache> ~2 licen[cs]ed?
apache-2  <apache lizenz> ~2(?: 0)?
apache-2  licen(?:ce|cia) <apache> (?:version |versi\S+n |v)?2(?: 0)?
apache-1.1  <apache> (?:software )?licen[cs]e ~1 1
apache-1  <apache> (?:software )?licen[cs]e ~1 0
agpl-3  (?:gnu )?<affero> general public licen[cs]e (?:\w+ ){0,9}?(?:version |v)3(?: 0)?
agpl-3  <agpl>(?:v3|3| ~3)(?: 0)?
agpl-1  <agpl>(?:v1| ~1)(?: 0)?
lgpl-3  (?:gnu )?<lesser general public> licen[cs]e (?:\w+ ){0,9}?(?:version |v)3(?: 0)?
lgpl-2.1  (?:gnu )?<lesser general public> licen[cs]e (?:\w+ ){0,9}?(?:version |v)2 1
lgpl-2  (?:gnu )?<library general public> licen[cs]e(?: (?:\w+ ){0,9}?(?:version |v)2(?: 0)?)?
lgpl-3  <lgpl>(?:v3|3| ~3)(?: 0)?
lgpl-2.1  <lgpl>(?:v2|2| ~2) 1
lgpl-2  <lgpl>(?:v2|2| ~2)(?: 0)?
gpl-3  (?:gnu )?<general public licen>[cs]e (?:\w+ ){0,9}?(?:version |v)3(?: 0)?
gpl-2  (?:gnu )?<general public licen>[cs]e (?:\w+ ){0,9}?(?:version |v)2(?: 0)?
gpl-1  (?:gnu )?<general public licen>[cs]e (?:\w+ ){0,9}?(?:version |v)1(?: 0)?
gpl-3  version 3 of the <gnu general public> licen[cs]e
gpl-2  version 2 of the <gnu general public> licen[cs]e
gpl-3  (?:under the )?(?:gnu )?<gpl>(?:v3|3| ~3)(?: 0)?
gpl-2  (?:under the )?(?:gnu )?<gpl>(?:v2|2| ~2)(?: 0)?
gfdl-1.3  (?:gnu )?<free documentation licen>[cs]e ~1 3
gfdl-1.2  (?:gnu )?<free documentation licen>[cs]e ~1 2
gfdl-1.3  <gfdl> ~1 3
mpl-2  <mozilla public licen>[cs]e ~2(?: 0)?
mpl-1.1  <mozilla public licen>[cs]e ~1 1
mpl-2  <mpl>(?:v2| ~2 0)
mpl-1.1  <mpl> ~1 1
npl  <netscape public licen>[cs]e
epl-2  <eclipse public licen>[cs]e ~2(?: 0)?
epl-1  <eclipse public licen>[cs]e ~1(?: 0)?
epl-2  <epl> ~2 0
epl-1  <epl> ~1 0
bsd-3-clause  <eclipse distribution licen>[cs]e
cpl-1  <common public licen>[cs]e
cpal-1  <common public attribution> licen[cs]e
cddl  <common development and distribution> licen[cs]e
cddl  <cddl> ~1 [01]
eupl  <european union public licen>[cs]e
eupl  <eupl> ~1 [012]
cecill  <cecill> (?:[bc]|licen[cs]e|~2(?: [01])?)
0bsd  <0bsd>
0bsd  <zero clause bsd>(?: licen[cs]e)?
bsd-2-clause  <bsd> (?:2|two) clause
bsd-2-clause  (?:2 clause|two clause|simplified) <bsd>(?: licen[cs]e)?
bsd-2-clause  <freebsd licen>[cs]e
bsd-3-clause  <bsd> (?:3|three) clause
bsd-3-clause  (?:3 clause|three clause|new|modified|revised) <bsd>(?: licen[cs]e)?
bsd-3-clause-clear  <clear bsd> licen[cs]e
bsd-4-clause  <bsd> (?:4|four) clause
bsd-4-clause  (?:4 clause|four clause|original) <bsd> licen[cs]e
bsl-1  <boost software licen>[cs]e
bsl-1  <bsl 1 0>
busl-1.1  <business source licen>[cs]e
busl-1.1  <busl 1 1>
sspl-1  <server side public licen>[cs]e
sspl-1  <sspl>(?:v1| ~1(?: 0)?)
elastic-2  <elastic licen>[cs]e ~2(?: 0)?
fsl  <functional source licen>[cs]e
commons-clause  <commons clause> (?:licen[cs]e )?(?:condition|restriction)
polyform  <polyform> (?:noncommercial|small business|shield|strict|perimeter|free trial)
hippocratic  <hippocratic licen>[cs]e
blueoak-1  <blue oak model> licen[cs]e
artistic-2  <artistic> (?:licen[cs]e )?~2 0
afl  <academic free licen>[cs]e
osl  <open software licen>[cs]e
ecl  <educational community licen>[cs]e
ms-pl  <microsoft public licen>[cs]e
ms-rl  <microsoft reciprocal licen>[cs]e
apsl  <apple public source> licen[cs]e
ipl-1  <ibm public licen>[cs]e
qpl-1  <q public licen>[cs]e
zpl  <zope public licen>[cs]e
lppl  <latex project public> licen[cs]e
upl-1  <universal permissive licen>[cs]e
mulanpsl  <mulan> (?:permissive software licen[cs]e|psl)
ncsa  <ncsa open source> licen[cs]e
nasa  <nasa open source> agreement
psf  <python software foundation licen>[cs]e
php  <php licen>[cs]e
ruby  <ruby licen>[cs]e
vim  <vim licen>[cs]e
postgresql  <postgresql licen>[cs]e
openssl  <openssl licen>[cs]e
openldap  <openldap public licen>[cs]e
sleepycat  <sleepycat licen>[cs]e
ftl  <freetype> (?:project )?licen[cs]e
w3c  <w3c software> (?:and document )?(?:notice and )?licen[cs]e
zlib  <zlib> (?:libpng )?licen[cs]e
isc  <isc licen>[cs]ed?
wtfpl  <wtfpl>
beerware  <beer> ?ware licen[cs]e
unlicense  under the <unlicense>
ofl-1.1  (?:sil )?<open font licen>[cs]e
ufl  <ubuntu font licen>[cs]e
cern-ohl  <cern> (?:ohl|open hardware licen[cs]e)
cc-by-nc-nd  <cc by nc nd>
cc-by-nc-sa  <cc by nc sa>
cc-by-nc  <cc by nc>
cc-by-nd  <cc by nd>
cc-by-sa  <cc by sa>
cc-by  <cc by> (?:[1-4] [05]|licen[cs]ed?)
cc-by  under (?:an? |the )?<cc by>(?! n[cd] | sa )
cc-by-nc-nd  (?:creative commons )?<attribution non> ?commercial no ?deriv\w*
cc-by-nc-sa  (?:creative commons )?<attribution non> ?commercial share ?alike
cc-by-nc  (?:creative commons )?<attribution non> ?commercial
cc-by-nd  (?:creative commons )?<attribution no> ?deriv\w*
cc-by-sa  (?:creative commons )?<attribution share> ?alike
cc-by  <creative commons attribution>
cc-by-nc  (?:creative commons )?<namensnennung> (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa  (?:creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-nd  (?:creative commons )?<namensnennung> keine bearbeitung(?:en)?
cc-by  creative commons <namensnennung>
cc-by-nc  (?:creative commons )?<attribution pas> d\S* ?utilisation commerciale
cc-by-sa  (?:creative commons )?<attribution partage> dans les m\S+mes conditions
cc-by-nd  (?:creative commons )?<attribution pas> de modification
cc-by-nc  <atribuci>\S+n no ?comercial
cc-by-sa  <atribuci>\S+n compartir ?igual
cc-by-nd  <atribuci>\S+n sin ?(?:obra ?)?derivadas?
cc0  <cc0>(?: 1 0)?
cc0  <creative commons zero>
odbl  <open database licen>[cs]e
odbl  <odbl>
odc-by  <open data commons attribution> licen[cs]e
pddl  <public domain dedication and> licen[cs]e
cdla-permissive  <community data licen>[cs]e agreement permissive
cdla-sharing  <community data licen>[cs]e agreement sharing
ogl  <open government licen>[cs]e
etalab  <licence ouverte>
dl-de  <datenlizenz deutschland>
fal  <free art licen>[cs]e
fal  <licence art libre>
opl  <open publication licen>[cs]e
open-game  <open game licen>[cs]e
openrail  <openrail>(?: m)?
openrail  <open rail m>
"""

MENTION_RULES = r"""
mit  <mit licen>[cs]ed?
mit  <mit style> licen[cs]e
mit  <license mit>
apache  <apache> (?:software )?licen[cs]ed?
agpl  (?:gnu )?<affero> (?:gpl|general public licen[cs]e)
lgpl  (?:gnu )?<lesser> (?:gpl|general public licen[cs]e)
lgpl  under the (?:gnu )?<lgpl>
gpl  (?:gnu )?<general public licen>[cs]e
gpl  (?:under the|gnu) <gpl>
gfdl  (?:gnu )?<free documentation licen>[cs]e
mpl  <mozilla public licen>[cs]e
epl  <eclipse public licen>[cs]e
bsd  <bsd> (?:style |like )?licen[cs]ed?
artistic  under the <artistic licen>[cs]e
cc  <creative commons licen>[cs]ed?
public-domain  (?:in|into|to) the <public domain>
public-domain  <gemeinfrei>
public-domain  dans le <domaine public>
public-domain  (?:de|en el) <dominio p>\S+blico
proprietary  <all rights reserved>
proprietary  <alle rechte vorbehalten>
proprietary  <tous droits r>\S+serv\S+s
proprietary  <todos los derechos reservados>
proprietary  <proprietary and confidential>
proprietary  <unauthori>[sz]ed (?:copying|reproduction|distribution) (?:\w+ ){0,8}?prohibited
proprietary  may <not be reproduced> (?:\w+ ){0,16}?without (?:\w+ ){0,3}?(?:permission|consent)
non-commercial  <for non> ?commercial (?:use|purposes) only
non-commercial  <for personal> (?:and )?(?:non ?commercial )?use only
no-machine-learning  may <not be used> (?:to train|for training) (?:ai|artificial|machine)
"""

# Each rule tier with the confidence score assigned to its matches.
RULE_TIERS = [
    (FALSE_POSITIVE_RULES, 0.0),
    (LICENSE_TEXT_RULES, 1.0),
    (URL_RULES, 0.95),
    (NAME_RULES, 0.9),
    (MENTION_RULES, 0.6),
]

# Phrases that are always reported, regardless of how the rules classify the surrounding text.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
