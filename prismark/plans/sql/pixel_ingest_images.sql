SELECT image_id, label, [(pixel0 / 255.0)::FLOAT, (pixel1 / 255.0)::FLOAT, (pixel2 / 255.0)::FLOAT, (pixel3 / 255.0)::FLOAT, (pixel4 / 255.0)::FLOAT, (pixel5 / 255.0)::FLOAT, (pixel6 / 255.0)::FLOAT, (pixel7 / 255.0)::FLOAT, (pixel8 / 255.0)::FLOAT, (pixel9 / 255.0)::FLOAT, (pixel10 / 255.0)::FLOAT, (pixel11 / 255.0)::FLOAT, (pixel12 / 255.0)::FLOAT, (pixel13 / 255.0)::FLOAT, (pixel14 / 255.0)::FLOAT, (pixel15 / 255.0)::FLOAT, (pixel16 / 255.0)::FLOAT, (pixel17 / 255.0)::FLOAT, (pixel18 / 255.0)::FLOAT, (pixel19 / 255.0)::FLOAT, (pixel20 / 255.0)::FLOAT, (pixel21 / 255.0)::FLOAT, (pixel22 / 255.0)::FLOAT, (pixel23 / 255.0)::FLOAT, (pixel24 / 255.0)::FLOAT, (pixel25 / 255.0)::FLOAT, (pixel26 / 255.0)::FLOAT, (pixel27 / 255.0)::FLOAT, (pixel28 / 255.0)::FLOAT, (pixel29 / 255.0)::FLOAT, (pixel30 / 255.0)::FLOAT, (pixel31 / 255.0)::FLOAT, (pixel32 / 255.0)::FLOAT, (pixel33 / 255.0)::FLOAT, (pixel34 / 255.0)::FLOAT, (pixel35 / 255.0)::FLOAT, (pixel36 / 255.0)::FLOAT, (pixel37 / 255.0)::FLOAT, (pixel38 / 255.0)::FLOAT, (pixel39 / 255.0)::FLOAT, (pixel40 / 255.0)::FLOAT, (pixel41 / 255.0)::FLOAT, (pixel42 / 255.0)::FLOAT, (pixel43 / 255.0)::FLOAT, (pixel44 / 255.0)::FLOAT, (pixel45 / 255.0)::FLOAT, (pixel46 / 255.0)::FLOAT, (pixel47 / 255.0)::FLOAT, (pixel48 / 255.0)::FLOAT, (pixel49 / 255.0)::FLOAT, (pixel50 / 255.0)::FLOAT, (pixel51 / 255.0)::FLOAT, (pixel52 / 255.0)::FLOAT, (pixel53 / 255.0)::FLOAT, (pixel54 / 255.0)::FLOAT, (pixel55 / 255.0)::FLOAT, (pixel56 / 255.0)::FLOAT, (pixel57 / 255.0)::FLOAT, (pixel58 / 255.0)::FLOAT, (pixel59 / 255.0)::FLOAT, (pixel60 / 255.0)::FLOAT, (pixel61 / 255.0)::FLOAT, (pixel62 / 255.0)::FLOAT, (pixel63 / 255.0)::FLOAT, (pixel64 / 255.0)::FLOAT, (pixel65 / 255.0)::FLOAT, (pixel66 / 255.0)::FLOAT, (pixel67 / 255.0)::FLOAT, (pixel68 / 255.0)::FLOAT, (pixel69 / 255.0)::FLOAT, (pixel70 / 255.0)::FLOAT, (pixel71 / 255.0)::FLOAT, (pixel72 / 255.0)::FLOAT, (pixel73 / 255.0)::FLOAT, (pixel74 / 255.0)::FLOAT, (pixel75 / 255.0)::FLOAT, (pixel76 / 255.0)::FLOAT, (pixel77 / 255.0)::FLOAT, (pixel78 / 255.0)::FLOAT, (pixel79 / 255.0)::FLOAT, (pixel80 / 255.0)::FLOAT, (pixel81 / 255.0)::FLOAT, (pixel82 / 255.0)::FLOAT, (pixel83 / 255.0)::FLOAT, (pixel84 / 255.0)::FLOAT, (pixel85 / 255.0)::FLOAT, (pixel86 / 255.0)::FLOAT, (pixel87 / 255.0)::FLOAT, (pixel88 / 255.0)::FLOAT, (pixel89 / 255.0)::FLOAT, (pixel90 / 255.0)::FLOAT, (pixel91 / 255.0)::FLOAT, (pixel92 / 255.0)::FLOAT, (pixel93 / 255.0)::FLOAT, (pixel94 / 255.0)::FLOAT, (pixel95 / 255.0)::FLOAT, (pixel96 / 255.0)::FLOAT, (pixel97 / 255.0)::FLOAT, (pixel98 / 255.0)::FLOAT, (pixel99 / 255.0)::FLOAT, (pixel100 / 255.0)::FLOAT, (pixel101 / 255.0)::FLOAT, (pixel102 / 255.0)::FLOAT, (pixel103 / 255.0)::FLOAT, (pixel104 / 255.0)::FLOAT, (pixel105 / 255.0)::FLOAT, (pixel106 / 255.0)::FLOAT, (pixel107 / 255.0)::FLOAT, (pixel108 / 255.0)::FLOAT, (pixel109 / 255.0)::FLOAT, (pixel110 / 255.0)::FLOAT, (pixel111 / 255.0)::FLOAT, (pixel112 / 255.0)::FLOAT, (pixel113 / 255.0)::FLOAT, (pixel114 / 255.0)::FLOAT, (pixel115 / 255.0)::FLOAT, (pixel116 / 255.0)::FLOAT, (pixel117 / 255.0)::FLOAT, (pixel118 / 255.0)::FLOAT, (pixel119 / 255.0)::FLOAT, (pixel120 / 255.0)::FLOAT, (pixel121 / 255.0)::FLOAT, (pixel122 / 255.0)::FLOAT, (pixel123 / 255.0)::FLOAT, (pixel124 / 255.0)::FLOAT, (pixel125 / 255.0)::FLOAT, (pixel126 / 255.0)::FLOAT, (pixel127 / 255.0)::FLOAT, (pixel128 / 255.0)::FLOAT, (pixel129 / 255.0)::FLOAT, (pixel130 / 255.0)::FLOAT, (pixel131 / 255.0)::FLOAT, (pixel132 / 255.0)::FLOAT, (pixel133 / 255.0)::FLOAT, (pixel134 / 255.0)::FLOAT, (pixel135 / 255.0)::FLOAT, (pixel136 / 255.0)::FLOAT, (pixel137 / 255.0)::FLOAT, (pixel138 / 255.0)::FLOAT, (pixel139 / 255.0)::FLOAT, (pixel140 / 255.0)::FLOAT, (pixel141 / 255.0)::FLOAT, (pixel142 / 255.0)::FLOAT, (pixel143 / 255.0)::FLOAT, (pixel144 / 255.0)::FLOAT, (pixel145 / 255.0)::FLOAT, (pixel146 / 255.0)::FLOAT, (pixel147 / 255.0)::FLOAT, (pixel148 / 255.0)::FLOAT, (pixel149 / 255.0)::FLOAT, (pixel150 / 255.0)::FLOAT, (pixel151 / 255.0)::FLOAT, (pixel152 / 255.0)::FLOAT, (pixel153 / 255.0)::FLOAT, (pixel154 / 255.0)::FLOAT, (pixel155 / 255.0)::FLOAT, (pixel156 / 255.0)::FLOAT, (pixel157 / 255.0)::FLOAT, (pixel158 / 255.0)::FLOAT, (pixel159 / 255.0)::FLOAT, (pixel160 / 255.0)::FLOAT, (pixel161 / 255.0)::FLOAT, (pixel162 / 255.0)::FLOAT, (pixel163 / 255.0)::FLOAT, (pixel164 / 255.0)::FLOAT, (pixel165 / 255.0)::FLOAT, (pixel166 / 255.0)::FLOAT, (pixel167 / 255.0)::FLOAT, (pixel168 / 255.0)::FLOAT, (pixel169 / 255.0)::FLOAT, (pixel170 / 255.0)::FLOAT, (pixel171 / 255.0)::FLOAT, (pixel172 / 255.0)::FLOAT, (pixel173 / 255.0)::FLOAT, (pixel174 / 255.0)::FLOAT, (pixel175 / 255.0)::FLOAT, (pixel176 / 255.0)::FLOAT, (pixel177 / 255.0)::FLOAT, (pixel178 / 255.0)::FLOAT, (pixel179 / 255.0)::FLOAT, (pixel180 / 255.0)::FLOAT, (pixel181 / 255.0)::FLOAT, (pixel182 / 255.0)::FLOAT, (pixel183 / 255.0)::FLOAT, (pixel184 / 255.0)::FLOAT, (pixel185 / 255.0)::FLOAT, (pixel186 / 255.0)::FLOAT, (pixel187 / 255.0)::FLOAT, (pixel188 / 255.0)::FLOAT, (pixel189 / 255.0)::FLOAT, (pixel190 / 255.0)::FLOAT, (pixel191 / 255.0)::FLOAT, (pixel192 / 255.0)::FLOAT, (pixel193 / 255.0)::FLOAT, (pixel194 / 255.0)::FLOAT, (pixel195 / 255.0)::FLOAT, (pixel196 / 255.0)::FLOAT, (pixel197 / 255.0)::FLOAT, (pixel198 / 255.0)::FLOAT, (pixel199 / 255.0)::FLOAT, (pixel200 / 255.0)::FLOAT, (pixel201 / 255.0)::FLOAT, (pixel202 / 255.0)::FLOAT, (pixel203 / 255.0)::FLOAT, (pixel204 / 255.0)::FLOAT, (pixel205 / 255.0)::FLOAT, (pixel206 / 255.0)::FLOAT, (pixel207 / 255.0)::FLOAT, (pixel208 / 255.0)::FLOAT, (pixel209 / 255.0)::FLOAT, (pixel210 / 255.0)::FLOAT, (pixel211 / 255.0)::FLOAT, (pixel212 / 255.0)::FLOAT, (pixel213 / 255.0)::FLOAT, (pixel214 / 255.0)::FLOAT, (pixel215 / 255.0)::FLOAT, (pixel216 / 255.0)::FLOAT, (pixel217 / 255.0)::FLOAT, (pixel218 / 255.0)::FLOAT, (pixel219 / 255.0)::FLOAT, (pixel220 / 255.0)::FLOAT, (pixel221 / 255.0)::FLOAT, (pixel222 / 255.0)::FLOAT, (pixel223 / 255.0)::FLOAT, (pixel224 / 255.0)::FLOAT, (pixel225 / 255.0)::FLOAT, (pixel226 / 255.0)::FLOAT, (pixel227 / 255.0)::FLOAT, (pixel228 / 255.0)::FLOAT, (pixel229 / 255.0)::FLOAT, (pixel230 / 255.0)::FLOAT, (pixel231 / 255.0)::FLOAT, (pixel232 / 255.0)::FLOAT, (pixel233 / 255.0)::FLOAT, (pixel234 / 255.0)::FLOAT, (pixel235 / 255.0)::FLOAT, (pixel236 / 255.0)::FLOAT, (pixel237 / 255.0)::FLOAT, (pixel238 / 255.0)::FLOAT, (pixel239 / 255.0)::FLOAT, (pixel240 / 255.0)::FLOAT, (pixel241 / 255.0)::FLOAT, (pixel242 / 255.0)::FLOAT, (pixel243 / 255.0)::FLOAT, (pixel244 / 255.0)::FLOAT, (pixel245 / 255.0)::FLOAT, (pixel246 / 255.0)::FLOAT, (pixel247 / 255.0)::FLOAT, (pixel248 / 255.0)::FLOAT, (pixel249 / 255.0)::FLOAT, (pixel250 / 255.0)::FLOAT, (pixel251 / 255.0)::FLOAT, (pixel252 / 255.0)::FLOAT, (pixel253 / 255.0)::FLOAT, (pixel254 / 255.0)::FLOAT, (pixel255 / 255.0)::FLOAT, (pixel256 / 255.0)::FLOAT, (pixel257 / 255.0)::FLOAT, (pixel258 / 255.0)::FLOAT, (pixel259 / 255.0)::FLOAT, (pixel260 / 255.0)::FLOAT, (pixel261 / 255.0)::FLOAT, (pixel262 / 255.0)::FLOAT, (pixel263 / 255.0)::FLOAT, (pixel264 / 255.0)::FLOAT, (pixel265 / 255.0)::FLOAT, (pixel266 / 255.0)::FLOAT, (pixel267 / 255.0)::FLOAT, (pixel268 / 255.0)::FLOAT, (pixel269 / 255.0)::FLOAT, (pixel270 / 255.0)::FLOAT, (pixel271 / 255.0)::FLOAT, (pixel272 / 255.0)::FLOAT, (pixel273 / 255.0)::FLOAT, (pixel274 / 255.0)::FLOAT, (pixel275 / 255.0)::FLOAT, (pixel276 / 255.0)::FLOAT, (pixel277 / 255.0)::FLOAT, (pixel278 / 255.0)::FLOAT, (pixel279 / 255.0)::FLOAT, (pixel280 / 255.0)::FLOAT, (pixel281 / 255.0)::FLOAT, (pixel282 / 255.0)::FLOAT, (pixel283 / 255.0)::FLOAT, (pixel284 / 255.0)::FLOAT, (pixel285 / 255.0)::FLOAT, (pixel286 / 255.0)::FLOAT, (pixel287 / 255.0)::FLOAT, (pixel288 / 255.0)::FLOAT, (pixel289 / 255.0)::FLOAT, (pixel290 / 255.0)::FLOAT, (pixel291 / 255.0)::FLOAT, (pixel292 / 255.0)::FLOAT, (pixel293 / 255.0)::FLOAT, (pixel294 / 255.0)::FLOAT, (pixel295 / 255.0)::FLOAT, (pixel296 / 255.0)::FLOAT, (pixel297 / 255.0)::FLOAT, (pixel298 / 255.0)::FLOAT, (pixel299 / 255.0)::FLOAT, (pixel300 / 255.0)::FLOAT, (pixel301 / 255.0)::FLOAT, (pixel302 / 255.0)::FLOAT, (pixel303 / 255.0)::FLOAT, (pixel304 / 255.0)::FLOAT, (pixel305 / 255.0)::FLOAT, (pixel306 / 255.0)::FLOAT, (pixel307 / 255.0)::FLOAT, (pixel308 / 255.0)::FLOAT, (pixel309 / 255.0)::FLOAT, (pixel310 / 255.0)::FLOAT, (pixel311 / 255.0)::FLOAT, (pixel312 / 255.0)::FLOAT, (pixel313 / 255.0)::FLOAT, (pixel314 / 255.0)::FLOAT, (pixel315 / 255.0)::FLOAT, (pixel316 / 255.0)::FLOAT, (pixel317 / 255.0)::FLOAT, (pixel318 / 255.0)::FLOAT, (pixel319 / 255.0)::FLOAT, (pixel320 / 255.0)::FLOAT, (pixel321 / 255.0)::FLOAT, (pixel322 / 255.0)::FLOAT, (pixel323 / 255.0)::FLOAT, (pixel324 / 255.0)::FLOAT, (pixel325 / 255.0)::FLOAT, (pixel326 / 255.0)::FLOAT, (pixel327 / 255.0)::FLOAT, (pixel328 / 255.0)::FLOAT, (pixel329 / 255.0)::FLOAT, (pixel330 / 255.0)::FLOAT, (pixel331 / 255.0)::FLOAT, (pixel332 / 255.0)::FLOAT, (pixel333 / 255.0)::FLOAT, (pixel334 / 255.0)::FLOAT, (pixel335 / 255.0)::FLOAT, (pixel336 / 255.0)::FLOAT, (pixel337 / 255.0)::FLOAT, (pixel338 / 255.0)::FLOAT, (pixel339 / 255.0)::FLOAT, (pixel340 / 255.0)::FLOAT, (pixel341 / 255.0)::FLOAT, (pixel342 / 255.0)::FLOAT, (pixel343 / 255.0)::FLOAT, (pixel344 / 255.0)::FLOAT, (pixel345 / 255.0)::FLOAT, (pixel346 / 255.0)::FLOAT, (pixel347 / 255.0)::FLOAT, (pixel348 / 255.0)::FLOAT, (pixel349 / 255.0)::FLOAT, (pixel350 / 255.0)::FLOAT, (pixel351 / 255.0)::FLOAT, (pixel352 / 255.0)::FLOAT, (pixel353 / 255.0)::FLOAT, (pixel354 / 255.0)::FLOAT, (pixel355 / 255.0)::FLOAT, (pixel356 / 255.0)::FLOAT, (pixel357 / 255.0)::FLOAT, (pixel358 / 255.0)::FLOAT, (pixel359 / 255.0)::FLOAT, (pixel360 / 255.0)::FLOAT, (pixel361 / 255.0)::FLOAT, (pixel362 / 255.0)::FLOAT, (pixel363 / 255.0)::FLOAT, (pixel364 / 255.0)::FLOAT, (pixel365 / 255.0)::FLOAT, (pixel366 / 255.0)::FLOAT, (pixel367 / 255.0)::FLOAT, (pixel368 / 255.0)::FLOAT, (pixel369 / 255.0)::FLOAT, (pixel370 / 255.0)::FLOAT, (pixel371 / 255.0)::FLOAT, (pixel372 / 255.0)::FLOAT, (pixel373 / 255.0)::FLOAT, (pixel374 / 255.0)::FLOAT, (pixel375 / 255.0)::FLOAT, (pixel376 / 255.0)::FLOAT, (pixel377 / 255.0)::FLOAT, (pixel378 / 255.0)::FLOAT, (pixel379 / 255.0)::FLOAT, (pixel380 / 255.0)::FLOAT, (pixel381 / 255.0)::FLOAT, (pixel382 / 255.0)::FLOAT, (pixel383 / 255.0)::FLOAT, (pixel384 / 255.0)::FLOAT, (pixel385 / 255.0)::FLOAT, (pixel386 / 255.0)::FLOAT, (pixel387 / 255.0)::FLOAT, (pixel388 / 255.0)::FLOAT, (pixel389 / 255.0)::FLOAT, (pixel390 / 255.0)::FLOAT, (pixel391 / 255.0)::FLOAT, (pixel392 / 255.0)::FLOAT, (pixel393 / 255.0)::FLOAT, (pixel394 / 255.0)::FLOAT, (pixel395 / 255.0)::FLOAT, (pixel396 / 255.0)::FLOAT, (pixel397 / 255.0)::FLOAT, (pixel398 / 255.0)::FLOAT, (pixel399 / 255.0)::FLOAT, (pixel400 / 255.0)::FLOAT, (pixel401 / 255.0)::FLOAT, (pixel402 / 255.0)::FLOAT, (pixel403 / 255.0)::FLOAT, (pixel404 / 255.0)::FLOAT, (pixel405 / 255.0)::FLOAT, (pixel406 / 255.0)::FLOAT, (pixel407 / 255.0)::FLOAT, (pixel408 / 255.0)::FLOAT, (pixel409 / 255.0)::FLOAT, (pixel410 / 255.0)::FLOAT, (pixel411 / 255.0)::FLOAT, (pixel412 / 255.0)::FLOAT, (pixel413 / 255.0)::FLOAT, (pixel414 / 255.0)::FLOAT, (pixel415 / 255.0)::FLOAT, (pixel416 / 255.0)::FLOAT, (pixel417 / 255.0)::FLOAT, (pixel418 / 255.0)::FLOAT, (pixel419 / 255.0)::FLOAT, (pixel420 / 255.0)::FLOAT, (pixel421 / 255.0)::FLOAT, (pixel422 / 255.0)::FLOAT, (pixel423 / 255.0)::FLOAT, (pixel424 / 255.0)::FLOAT, (pixel425 / 255.0)::FLOAT, (pixel426 / 255.0)::FLOAT, (pixel427 / 255.0)::FLOAT, (pixel428 / 255.0)::FLOAT, (pixel429 / 255.0)::FLOAT, (pixel430 / 255.0)::FLOAT, (pixel431 / 255.0)::FLOAT, (pixel432 / 255.0)::FLOAT, (pixel433 / 255.0)::FLOAT, (pixel434 / 255.0)::FLOAT, (pixel435 / 255.0)::FLOAT, (pixel436 / 255.0)::FLOAT, (pixel437 / 255.0)::FLOAT, (pixel438 / 255.0)::FLOAT, (pixel439 / 255.0)::FLOAT, (pixel440 / 255.0)::FLOAT, (pixel441 / 255.0)::FLOAT, (pixel442 / 255.0)::FLOAT, (pixel443 / 255.0)::FLOAT, (pixel444 / 255.0)::FLOAT, (pixel445 / 255.0)::FLOAT, (pixel446 / 255.0)::FLOAT, (pixel447 / 255.0)::FLOAT, (pixel448 / 255.0)::FLOAT, (pixel449 / 255.0)::FLOAT, (pixel450 / 255.0)::FLOAT, (pixel451 / 255.0)::FLOAT, (pixel452 / 255.0)::FLOAT, (pixel453 / 255.0)::FLOAT, (pixel454 / 255.0)::FLOAT, (pixel455 / 255.0)::FLOAT, (pixel456 / 255.0)::FLOAT, (pixel457 / 255.0)::FLOAT, (pixel458 / 255.0)::FLOAT, (pixel459 / 255.0)::FLOAT, (pixel460 / 255.0)::FLOAT, (pixel461 / 255.0)::FLOAT, (pixel462 / 255.0)::FLOAT, (pixel463 / 255.0)::FLOAT, (pixel464 / 255.0)::FLOAT, (pixel465 / 255.0)::FLOAT, (pixel466 / 255.0)::FLOAT, (pixel467 / 255.0)::FLOAT, (pixel468 / 255.0)::FLOAT, (pixel469 / 255.0)::FLOAT, (pixel470 / 255.0)::FLOAT, (pixel471 / 255.0)::FLOAT, (pixel472 / 255.0)::FLOAT, (pixel473 / 255.0)::FLOAT, (pixel474 / 255.0)::FLOAT, (pixel475 / 255.0)::FLOAT, (pixel476 / 255.0)::FLOAT, (pixel477 / 255.0)::FLOAT, (pixel478 / 255.0)::FLOAT, (pixel479 / 255.0)::FLOAT, (pixel480 / 255.0)::FLOAT, (pixel481 / 255.0)::FLOAT, (pixel482 / 255.0)::FLOAT, (pixel483 / 255.0)::FLOAT, (pixel484 / 255.0)::FLOAT, (pixel485 / 255.0)::FLOAT, (pixel486 / 255.0)::FLOAT, (pixel487 / 255.0)::FLOAT, (pixel488 / 255.0)::FLOAT, (pixel489 / 255.0)::FLOAT, (pixel490 / 255.0)::FLOAT, (pixel491 / 255.0)::FLOAT, (pixel492 / 255.0)::FLOAT, (pixel493 / 255.0)::FLOAT, (pixel494 / 255.0)::FLOAT, (pixel495 / 255.0)::FLOAT, (pixel496 / 255.0)::FLOAT, (pixel497 / 255.0)::FLOAT, (pixel498 / 255.0)::FLOAT, (pixel499 / 255.0)::FLOAT, (pixel500 / 255.0)::FLOAT, (pixel501 / 255.0)::FLOAT, (pixel502 / 255.0)::FLOAT, (pixel503 / 255.0)::FLOAT, (pixel504 / 255.0)::FLOAT, (pixel505 / 255.0)::FLOAT, (pixel506 / 255.0)::FLOAT, (pixel507 / 255.0)::FLOAT, (pixel508 / 255.0)::FLOAT, (pixel509 / 255.0)::FLOAT, (pixel510 / 255.0)::FLOAT, (pixel511 / 255.0)::FLOAT, (pixel512 / 255.0)::FLOAT, (pixel513 / 255.0)::FLOAT, (pixel514 / 255.0)::FLOAT, (pixel515 / 255.0)::FLOAT, (pixel516 / 255.0)::FLOAT, (pixel517 / 255.0)::FLOAT, (pixel518 / 255.0)::FLOAT, (pixel519 / 255.0)::FLOAT, (pixel520 / 255.0)::FLOAT, (pixel521 / 255.0)::FLOAT, (pixel522 / 255.0)::FLOAT, (pixel523 / 255.0)::FLOAT, (pixel524 / 255.0)::FLOAT, (pixel525 / 255.0)::FLOAT, (pixel526 / 255.0)::FLOAT, (pixel527 / 255.0)::FLOAT, (pixel528 / 255.0)::FLOAT, (pixel529 / 255.0)::FLOAT, (pixel530 / 255.0)::FLOAT, (pixel531 / 255.0)::FLOAT, (pixel532 / 255.0)::FLOAT, (pixel533 / 255.0)::FLOAT, (pixel534 / 255.0)::FLOAT, (pixel535 / 255.0)::FLOAT, (pixel536 / 255.0)::FLOAT, (pixel537 / 255.0)::FLOAT, (pixel538 / 255.0)::FLOAT, (pixel539 / 255.0)::FLOAT, (pixel540 / 255.0)::FLOAT, (pixel541 / 255.0)::FLOAT, (pixel542 / 255.0)::FLOAT, (pixel543 / 255.0)::FLOAT, (pixel544 / 255.0)::FLOAT, (pixel545 / 255.0)::FLOAT, (pixel546 / 255.0)::FLOAT, (pixel547 / 255.0)::FLOAT, (pixel548 / 255.0)::FLOAT, (pixel549 / 255.0)::FLOAT, (pixel550 / 255.0)::FLOAT, (pixel551 / 255.0)::FLOAT, (pixel552 / 255.0)::FLOAT, (pixel553 / 255.0)::FLOAT, (pixel554 / 255.0)::FLOAT, (pixel555 / 255.0)::FLOAT, (pixel556 / 255.0)::FLOAT, (pixel557 / 255.0)::FLOAT, (pixel558 / 255.0)::FLOAT, (pixel559 / 255.0)::FLOAT, (pixel560 / 255.0)::FLOAT, (pixel561 / 255.0)::FLOAT, (pixel562 / 255.0)::FLOAT, (pixel563 / 255.0)::FLOAT, (pixel564 / 255.0)::FLOAT, (pixel565 / 255.0)::FLOAT, (pixel566 / 255.0)::FLOAT, (pixel567 / 255.0)::FLOAT, (pixel568 / 255.0)::FLOAT, (pixel569 / 255.0)::FLOAT, (pixel570 / 255.0)::FLOAT, (pixel571 / 255.0)::FLOAT, (pixel572 / 255.0)::FLOAT, (pixel573 / 255.0)::FLOAT, (pixel574 / 255.0)::FLOAT, (pixel575 / 255.0)::FLOAT, (pixel576 / 255.0)::FLOAT, (pixel577 / 255.0)::FLOAT, (pixel578 / 255.0)::FLOAT, (pixel579 / 255.0)::FLOAT, (pixel580 / 255.0)::FLOAT, (pixel581 / 255.0)::FLOAT, (pixel582 / 255.0)::FLOAT, (pixel583 / 255.0)::FLOAT, (pixel584 / 255.0)::FLOAT, (pixel585 / 255.0)::FLOAT, (pixel586 / 255.0)::FLOAT, (pixel587 / 255.0)::FLOAT, (pixel588 / 255.0)::FLOAT, (pixel589 / 255.0)::FLOAT, (pixel590 / 255.0)::FLOAT, (pixel591 / 255.0)::FLOAT, (pixel592 / 255.0)::FLOAT, (pixel593 / 255.0)::FLOAT, (pixel594 / 255.0)::FLOAT, (pixel595 / 255.0)::FLOAT, (pixel596 / 255.0)::FLOAT, (pixel597 / 255.0)::FLOAT, (pixel598 / 255.0)::FLOAT, (pixel599 / 255.0)::FLOAT, (pixel600 / 255.0)::FLOAT, (pixel601 / 255.0)::FLOAT, (pixel602 / 255.0)::FLOAT, (pixel603 / 255.0)::FLOAT, (pixel604 / 255.0)::FLOAT, (pixel605 / 255.0)::FLOAT, (pixel606 / 255.0)::FLOAT, (pixel607 / 255.0)::FLOAT, (pixel608 / 255.0)::FLOAT, (pixel609 / 255.0)::FLOAT, (pixel610 / 255.0)::FLOAT, (pixel611 / 255.0)::FLOAT, (pixel612 / 255.0)::FLOAT, (pixel613 / 255.0)::FLOAT, (pixel614 / 255.0)::FLOAT, (pixel615 / 255.0)::FLOAT, (pixel616 / 255.0)::FLOAT, (pixel617 / 255.0)::FLOAT, (pixel618 / 255.0)::FLOAT, (pixel619 / 255.0)::FLOAT, (pixel620 / 255.0)::FLOAT, (pixel621 / 255.0)::FLOAT, (pixel622 / 255.0)::FLOAT, (pixel623 / 255.0)::FLOAT, (pixel624 / 255.0)::FLOAT, (pixel625 / 255.0)::FLOAT, (pixel626 / 255.0)::FLOAT, (pixel627 / 255.0)::FLOAT, (pixel628 / 255.0)::FLOAT, (pixel629 / 255.0)::FLOAT, (pixel630 / 255.0)::FLOAT, (pixel631 / 255.0)::FLOAT, (pixel632 / 255.0)::FLOAT, (pixel633 / 255.0)::FLOAT, (pixel634 / 255.0)::FLOAT, (pixel635 / 255.0)::FLOAT, (pixel636 / 255.0)::FLOAT, (pixel637 / 255.0)::FLOAT, (pixel638 / 255.0)::FLOAT, (pixel639 / 255.0)::FLOAT, (pixel640 / 255.0)::FLOAT, (pixel641 / 255.0)::FLOAT, (pixel642 / 255.0)::FLOAT, (pixel643 / 255.0)::FLOAT, (pixel644 / 255.0)::FLOAT, (pixel645 / 255.0)::FLOAT, (pixel646 / 255.0)::FLOAT, (pixel647 / 255.0)::FLOAT, (pixel648 / 255.0)::FLOAT, (pixel649 / 255.0)::FLOAT, (pixel650 / 255.0)::FLOAT, (pixel651 / 255.0)::FLOAT, (pixel652 / 255.0)::FLOAT, (pixel653 / 255.0)::FLOAT, (pixel654 / 255.0)::FLOAT, (pixel655 / 255.0)::FLOAT, (pixel656 / 255.0)::FLOAT, (pixel657 / 255.0)::FLOAT, (pixel658 / 255.0)::FLOAT, (pixel659 / 255.0)::FLOAT, (pixel660 / 255.0)::FLOAT, (pixel661 / 255.0)::FLOAT, (pixel662 / 255.0)::FLOAT, (pixel663 / 255.0)::FLOAT, (pixel664 / 255.0)::FLOAT, (pixel665 / 255.0)::FLOAT, (pixel666 / 255.0)::FLOAT, (pixel667 / 255.0)::FLOAT, (pixel668 / 255.0)::FLOAT, (pixel669 / 255.0)::FLOAT, (pixel670 / 255.0)::FLOAT, (pixel671 / 255.0)::FLOAT, (pixel672 / 255.0)::FLOAT, (pixel673 / 255.0)::FLOAT, (pixel674 / 255.0)::FLOAT, (pixel675 / 255.0)::FLOAT, (pixel676 / 255.0)::FLOAT, (pixel677 / 255.0)::FLOAT, (pixel678 / 255.0)::FLOAT, (pixel679 / 255.0)::FLOAT, (pixel680 / 255.0)::FLOAT, (pixel681 / 255.0)::FLOAT, (pixel682 / 255.0)::FLOAT, (pixel683 / 255.0)::FLOAT, (pixel684 / 255.0)::FLOAT, (pixel685 / 255.0)::FLOAT, (pixel686 / 255.0)::FLOAT, (pixel687 / 255.0)::FLOAT, (pixel688 / 255.0)::FLOAT, (pixel689 / 255.0)::FLOAT, (pixel690 / 255.0)::FLOAT, (pixel691 / 255.0)::FLOAT, (pixel692 / 255.0)::FLOAT, (pixel693 / 255.0)::FLOAT, (pixel694 / 255.0)::FLOAT, (pixel695 / 255.0)::FLOAT, (pixel696 / 255.0)::FLOAT, (pixel697 / 255.0)::FLOAT, (pixel698 / 255.0)::FLOAT, (pixel699 / 255.0)::FLOAT, (pixel700 / 255.0)::FLOAT, (pixel701 / 255.0)::FLOAT, (pixel702 / 255.0)::FLOAT, (pixel703 / 255.0)::FLOAT, (pixel704 / 255.0)::FLOAT, (pixel705 / 255.0)::FLOAT, (pixel706 / 255.0)::FLOAT, (pixel707 / 255.0)::FLOAT, (pixel708 / 255.0)::FLOAT, (pixel709 / 255.0)::FLOAT, (pixel710 / 255.0)::FLOAT, (pixel711 / 255.0)::FLOAT, (pixel712 / 255.0)::FLOAT, (pixel713 / 255.0)::FLOAT, (pixel714 / 255.0)::FLOAT, (pixel715 / 255.0)::FLOAT, (pixel716 / 255.0)::FLOAT, (pixel717 / 255.0)::FLOAT, (pixel718 / 255.0)::FLOAT, (pixel719 / 255.0)::FLOAT, (pixel720 / 255.0)::FLOAT, (pixel721 / 255.0)::FLOAT, (pixel722 / 255.0)::FLOAT, (pixel723 / 255.0)::FLOAT, (pixel724 / 255.0)::FLOAT, (pixel725 / 255.0)::FLOAT, (pixel726 / 255.0)::FLOAT, (pixel727 / 255.0)::FLOAT, (pixel728 / 255.0)::FLOAT, (pixel729 / 255.0)::FLOAT, (pixel730 / 255.0)::FLOAT, (pixel731 / 255.0)::FLOAT, (pixel732 / 255.0)::FLOAT, (pixel733 / 255.0)::FLOAT, (pixel734 / 255.0)::FLOAT, (pixel735 / 255.0)::FLOAT, (pixel736 / 255.0)::FLOAT, (pixel737 / 255.0)::FLOAT, (pixel738 / 255.0)::FLOAT, (pixel739 / 255.0)::FLOAT, (pixel740 / 255.0)::FLOAT, (pixel741 / 255.0)::FLOAT, (pixel742 / 255.0)::FLOAT, (pixel743 / 255.0)::FLOAT, (pixel744 / 255.0)::FLOAT, (pixel745 / 255.0)::FLOAT, (pixel746 / 255.0)::FLOAT, (pixel747 / 255.0)::FLOAT, (pixel748 / 255.0)::FLOAT, (pixel749 / 255.0)::FLOAT, (pixel750 / 255.0)::FLOAT, (pixel751 / 255.0)::FLOAT, (pixel752 / 255.0)::FLOAT, (pixel753 / 255.0)::FLOAT, (pixel754 / 255.0)::FLOAT, (pixel755 / 255.0)::FLOAT, (pixel756 / 255.0)::FLOAT, (pixel757 / 255.0)::FLOAT, (pixel758 / 255.0)::FLOAT, (pixel759 / 255.0)::FLOAT, (pixel760 / 255.0)::FLOAT, (pixel761 / 255.0)::FLOAT, (pixel762 / 255.0)::FLOAT, (pixel763 / 255.0)::FLOAT, (pixel764 / 255.0)::FLOAT, (pixel765 / 255.0)::FLOAT, (pixel766 / 255.0)::FLOAT, (pixel767 / 255.0)::FLOAT, (pixel768 / 255.0)::FLOAT, (pixel769 / 255.0)::FLOAT, (pixel770 / 255.0)::FLOAT, (pixel771 / 255.0)::FLOAT, (pixel772 / 255.0)::FLOAT, (pixel773 / 255.0)::FLOAT, (pixel774 / 255.0)::FLOAT, (pixel775 / 255.0)::FLOAT, (pixel776 / 255.0)::FLOAT, (pixel777 / 255.0)::FLOAT, (pixel778 / 255.0)::FLOAT, (pixel779 / 255.0)::FLOAT, (pixel780 / 255.0)::FLOAT, (pixel781 / 255.0)::FLOAT, (pixel782 / 255.0)::FLOAT, (pixel783 / 255.0)::FLOAT] AS image, 28 AS height, 28 AS width, 1 AS channels,
  CASE WHEN label IS NOT NULL THEN list_transform(range(0, 10), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END::FLOAT) END AS onehot
FROM pixel_images
WHERE pixel0 IS NOT NULL AND pixel1 IS NOT NULL AND pixel2 IS NOT NULL AND pixel3 IS NOT NULL AND pixel4 IS NOT NULL AND pixel5 IS NOT NULL AND pixel6 IS NOT NULL AND pixel7 IS NOT NULL AND pixel8 IS NOT NULL AND pixel9 IS NOT NULL AND pixel10 IS NOT NULL AND pixel11 IS NOT NULL AND pixel12 IS NOT NULL AND pixel13 IS NOT NULL AND pixel14 IS NOT NULL AND pixel15 IS NOT NULL AND pixel16 IS NOT NULL AND pixel17 IS NOT NULL AND pixel18 IS NOT NULL AND pixel19 IS NOT NULL AND pixel20 IS NOT NULL AND pixel21 IS NOT NULL AND pixel22 IS NOT NULL AND pixel23 IS NOT NULL AND pixel24 IS NOT NULL AND pixel25 IS NOT NULL AND pixel26 IS NOT NULL AND pixel27 IS NOT NULL AND pixel28 IS NOT NULL AND pixel29 IS NOT NULL AND pixel30 IS NOT NULL AND pixel31 IS NOT NULL AND pixel32 IS NOT NULL AND pixel33 IS NOT NULL AND pixel34 IS NOT NULL AND pixel35 IS NOT NULL AND pixel36 IS NOT NULL AND pixel37 IS NOT NULL AND pixel38 IS NOT NULL AND pixel39 IS NOT NULL AND pixel40 IS NOT NULL AND pixel41 IS NOT NULL AND pixel42 IS NOT NULL AND pixel43 IS NOT NULL AND pixel44 IS NOT NULL AND pixel45 IS NOT NULL AND pixel46 IS NOT NULL AND pixel47 IS NOT NULL AND pixel48 IS NOT NULL AND pixel49 IS NOT NULL AND pixel50 IS NOT NULL AND pixel51 IS NOT NULL AND pixel52 IS NOT NULL AND pixel53 IS NOT NULL AND pixel54 IS NOT NULL AND pixel55 IS NOT NULL AND pixel56 IS NOT NULL AND pixel57 IS NOT NULL AND pixel58 IS NOT NULL AND pixel59 IS NOT NULL AND pixel60 IS NOT NULL AND pixel61 IS NOT NULL AND pixel62 IS NOT NULL AND pixel63 IS NOT NULL AND pixel64 IS NOT NULL AND pixel65 IS NOT NULL AND pixel66 IS NOT NULL AND pixel67 IS NOT NULL AND pixel68 IS NOT NULL AND pixel69 IS NOT NULL AND pixel70 IS NOT NULL AND pixel71 IS NOT NULL AND pixel72 IS NOT NULL AND pixel73 IS NOT NULL AND pixel74 IS NOT NULL AND pixel75 IS NOT NULL AND pixel76 IS NOT NULL AND pixel77 IS NOT NULL AND pixel78 IS NOT NULL AND pixel79 IS NOT NULL AND pixel80 IS NOT NULL AND pixel81 IS NOT NULL AND pixel82 IS NOT NULL AND pixel83 IS NOT NULL AND pixel84 IS NOT NULL AND pixel85 IS NOT NULL AND pixel86 IS NOT NULL AND pixel87 IS NOT NULL AND pixel88 IS NOT NULL AND pixel89 IS NOT NULL AND pixel90 IS NOT NULL AND pixel91 IS NOT NULL AND pixel92 IS NOT NULL AND pixel93 IS NOT NULL AND pixel94 IS NOT NULL AND pixel95 IS NOT NULL AND pixel96 IS NOT NULL AND pixel97 IS NOT NULL AND pixel98 IS NOT NULL AND pixel99 IS NOT NULL AND pixel100 IS NOT NULL AND pixel101 IS NOT NULL AND pixel102 IS NOT NULL AND pixel103 IS NOT NULL AND pixel104 IS NOT NULL AND pixel105 IS NOT NULL AND pixel106 IS NOT NULL AND pixel107 IS NOT NULL AND pixel108 IS NOT NULL AND pixel109 IS NOT NULL AND pixel110 IS NOT NULL AND pixel111 IS NOT NULL AND pixel112 IS NOT NULL AND pixel113 IS NOT NULL AND pixel114 IS NOT NULL AND pixel115 IS NOT NULL AND pixel116 IS NOT NULL AND pixel117 IS NOT NULL AND pixel118 IS NOT NULL AND pixel119 IS NOT NULL AND pixel120 IS NOT NULL AND pixel121 IS NOT NULL AND pixel122 IS NOT NULL AND pixel123 IS NOT NULL AND pixel124 IS NOT NULL AND pixel125 IS NOT NULL AND pixel126 IS NOT NULL AND pixel127 IS NOT NULL AND pixel128 IS NOT NULL AND pixel129 IS NOT NULL AND pixel130 IS NOT NULL AND pixel131 IS NOT NULL AND pixel132 IS NOT NULL AND pixel133 IS NOT NULL AND pixel134 IS NOT NULL AND pixel135 IS NOT NULL AND pixel136 IS NOT NULL AND pixel137 IS NOT NULL AND pixel138 IS NOT NULL AND pixel139 IS NOT NULL AND pixel140 IS NOT NULL AND pixel141 IS NOT NULL AND pixel142 IS NOT NULL AND pixel143 IS NOT NULL AND pixel144 IS NOT NULL AND pixel145 IS NOT NULL AND pixel146 IS NOT NULL AND pixel147 IS NOT NULL AND pixel148 IS NOT NULL AND pixel149 IS NOT NULL AND pixel150 IS NOT NULL AND pixel151 IS NOT NULL AND pixel152 IS NOT NULL AND pixel153 IS NOT NULL AND pixel154 IS NOT NULL AND pixel155 IS NOT NULL AND pixel156 IS NOT NULL AND pixel157 IS NOT NULL AND pixel158 IS NOT NULL AND pixel159 IS NOT NULL AND pixel160 IS NOT NULL AND pixel161 IS NOT NULL AND pixel162 IS NOT NULL AND pixel163 IS NOT NULL AND pixel164 IS NOT NULL AND pixel165 IS NOT NULL AND pixel166 IS NOT NULL AND pixel167 IS NOT NULL AND pixel168 IS NOT NULL AND pixel169 IS NOT NULL AND pixel170 IS NOT NULL AND pixel171 IS NOT NULL AND pixel172 IS NOT NULL AND pixel173 IS NOT NULL AND pixel174 IS NOT NULL AND pixel175 IS NOT NULL AND pixel176 IS NOT NULL AND pixel177 IS NOT NULL AND pixel178 IS NOT NULL AND pixel179 IS NOT NULL AND pixel180 IS NOT NULL AND pixel181 IS NOT NULL AND pixel182 IS NOT NULL AND pixel183 IS NOT NULL AND pixel184 IS NOT NULL AND pixel185 IS NOT NULL AND pixel186 IS NOT NULL AND pixel187 IS NOT NULL AND pixel188 IS NOT NULL AND pixel189 IS NOT NULL AND pixel190 IS NOT NULL AND pixel191 IS NOT NULL AND pixel192 IS NOT NULL AND pixel193 IS NOT NULL AND pixel194 IS NOT NULL AND pixel195 IS NOT NULL AND pixel196 IS NOT NULL AND pixel197 IS NOT NULL AND pixel198 IS NOT NULL AND pixel199 IS NOT NULL AND pixel200 IS NOT NULL AND pixel201 IS NOT NULL AND pixel202 IS NOT NULL AND pixel203 IS NOT NULL AND pixel204 IS NOT NULL AND pixel205 IS NOT NULL AND pixel206 IS NOT NULL AND pixel207 IS NOT NULL AND pixel208 IS NOT NULL AND pixel209 IS NOT NULL AND pixel210 IS NOT NULL AND pixel211 IS NOT NULL AND pixel212 IS NOT NULL AND pixel213 IS NOT NULL AND pixel214 IS NOT NULL AND pixel215 IS NOT NULL AND pixel216 IS NOT NULL AND pixel217 IS NOT NULL AND pixel218 IS NOT NULL AND pixel219 IS NOT NULL AND pixel220 IS NOT NULL AND pixel221 IS NOT NULL AND pixel222 IS NOT NULL AND pixel223 IS NOT NULL AND pixel224 IS NOT NULL AND pixel225 IS NOT NULL AND pixel226 IS NOT NULL AND pixel227 IS NOT NULL AND pixel228 IS NOT NULL AND pixel229 IS NOT NULL AND pixel230 IS NOT NULL AND pixel231 IS NOT NULL AND pixel232 IS NOT NULL AND pixel233 IS NOT NULL AND pixel234 IS NOT NULL AND pixel235 IS NOT NULL AND pixel236 IS NOT NULL AND pixel237 IS NOT NULL AND pixel238 IS NOT NULL AND pixel239 IS NOT NULL AND pixel240 IS NOT NULL AND pixel241 IS NOT NULL AND pixel242 IS NOT NULL AND pixel243 IS NOT NULL AND pixel244 IS NOT NULL AND pixel245 IS NOT NULL AND pixel246 IS NOT NULL AND pixel247 IS NOT NULL AND pixel248 IS NOT NULL AND pixel249 IS NOT NULL AND pixel250 IS NOT NULL AND pixel251 IS NOT NULL AND pixel252 IS NOT NULL AND pixel253 IS NOT NULL AND pixel254 IS NOT NULL AND pixel255 IS NOT NULL AND pixel256 IS NOT NULL AND pixel257 IS NOT NULL AND pixel258 IS NOT NULL AND pixel259 IS NOT NULL AND pixel260 IS NOT NULL AND pixel261 IS NOT NULL AND pixel262 IS NOT NULL AND pixel263 IS NOT NULL AND pixel264 IS NOT NULL AND pixel265 IS NOT NULL AND pixel266 IS NOT NULL AND pixel267 IS NOT NULL AND pixel268 IS NOT NULL AND pixel269 IS NOT NULL AND pixel270 IS NOT NULL AND pixel271 IS NOT NULL AND pixel272 IS NOT NULL AND pixel273 IS NOT NULL AND pixel274 IS NOT NULL AND pixel275 IS NOT NULL AND pixel276 IS NOT NULL AND pixel277 IS NOT NULL AND pixel278 IS NOT NULL AND pixel279 IS NOT NULL AND pixel280 IS NOT NULL AND pixel281 IS NOT NULL AND pixel282 IS NOT NULL AND pixel283 IS NOT NULL AND pixel284 IS NOT NULL AND pixel285 IS NOT NULL AND pixel286 IS NOT NULL AND pixel287 IS NOT NULL AND pixel288 IS NOT NULL AND pixel289 IS NOT NULL AND pixel290 IS NOT NULL AND pixel291 IS NOT NULL AND pixel292 IS NOT NULL AND pixel293 IS NOT NULL AND pixel294 IS NOT NULL AND pixel295 IS NOT NULL AND pixel296 IS NOT NULL AND pixel297 IS NOT NULL AND pixel298 IS NOT NULL AND pixel299 IS NOT NULL AND pixel300 IS NOT NULL AND pixel301 IS NOT NULL AND pixel302 IS NOT NULL AND pixel303 IS NOT NULL AND pixel304 IS NOT NULL AND pixel305 IS NOT NULL AND pixel306 IS NOT NULL AND pixel307 IS NOT NULL AND pixel308 IS NOT NULL AND pixel309 IS NOT NULL AND pixel310 IS NOT NULL AND pixel311 IS NOT NULL AND pixel312 IS NOT NULL AND pixel313 IS NOT NULL AND pixel314 IS NOT NULL AND pixel315 IS NOT NULL AND pixel316 IS NOT NULL AND pixel317 IS NOT NULL AND pixel318 IS NOT NULL AND pixel319 IS NOT NULL AND pixel320 IS NOT NULL AND pixel321 IS NOT NULL AND pixel322 IS NOT NULL AND pixel323 IS NOT NULL AND pixel324 IS NOT NULL AND pixel325 IS NOT NULL AND pixel326 IS NOT NULL AND pixel327 IS NOT NULL AND pixel328 IS NOT NULL AND pixel329 IS NOT NULL AND pixel330 IS NOT NULL AND pixel331 IS NOT NULL AND pixel332 IS NOT NULL AND pixel333 IS NOT NULL AND pixel334 IS NOT NULL AND pixel335 IS NOT NULL AND pixel336 IS NOT NULL AND pixel337 IS NOT NULL AND pixel338 IS NOT NULL AND pixel339 IS NOT NULL AND pixel340 IS NOT NULL AND pixel341 IS NOT NULL AND pixel342 IS NOT NULL AND pixel343 IS NOT NULL AND pixel344 IS NOT NULL AND pixel345 IS NOT NULL AND pixel346 IS NOT NULL AND pixel347 IS NOT NULL AND pixel348 IS NOT NULL AND pixel349 IS NOT NULL AND pixel350 IS NOT NULL AND pixel351 IS NOT NULL AND pixel352 IS NOT NULL AND pixel353 IS NOT NULL AND pixel354 IS NOT NULL AND pixel355 IS NOT NULL AND pixel356 IS NOT NULL AND pixel357 IS NOT NULL AND pixel358 IS NOT NULL AND pixel359 IS NOT NULL AND pixel360 IS NOT NULL AND pixel361 IS NOT NULL AND pixel362 IS NOT NULL AND pixel363 IS NOT NULL AND pixel364 IS NOT NULL AND pixel365 IS NOT NULL AND pixel366 IS NOT NULL AND pixel367 IS NOT NULL AND pixel368 IS NOT NULL AND pixel369 IS NOT NULL AND pixel370 IS NOT NULL AND pixel371 IS NOT NULL AND pixel372 IS NOT NULL AND pixel373 IS NOT NULL AND pixel374 IS NOT NULL AND pixel375 IS NOT NULL AND pixel376 IS NOT NULL AND pixel377 IS NOT NULL AND pixel378 IS NOT NULL AND pixel379 IS NOT NULL AND pixel380 IS NOT NULL AND pixel381 IS NOT NULL AND pixel382 IS NOT NULL AND pixel383 IS NOT NULL AND pixel384 IS NOT NULL AND pixel385 IS NOT NULL AND pixel386 IS NOT NULL AND pixel387 IS NOT NULL AND pixel388 IS NOT NULL AND pixel389 IS NOT NULL AND pixel390 IS NOT NULL AND pixel391 IS NOT NULL AND pixel392 IS NOT NULL AND pixel393 IS NOT NULL AND pixel394 IS NOT NULL AND pixel395 IS NOT NULL AND pixel396 IS NOT NULL AND pixel397 IS NOT NULL AND pixel398 IS NOT NULL AND pixel399 IS NOT NULL AND pixel400 IS NOT NULL AND pixel401 IS NOT NULL AND pixel402 IS NOT NULL AND pixel403 IS NOT NULL AND pixel404 IS NOT NULL AND pixel405 IS NOT NULL AND pixel406 IS NOT NULL AND pixel407 IS NOT NULL AND pixel408 IS NOT NULL AND pixel409 IS NOT NULL AND pixel410 IS NOT NULL AND pixel411 IS NOT NULL AND pixel412 IS NOT NULL AND pixel413 IS NOT NULL AND pixel414 IS NOT NULL AND pixel415 IS NOT NULL AND pixel416 IS NOT NULL AND pixel417 IS NOT NULL AND pixel418 IS NOT NULL AND pixel419 IS NOT NULL AND pixel420 IS NOT NULL AND pixel421 IS NOT NULL AND pixel422 IS NOT NULL AND pixel423 IS NOT NULL AND pixel424 IS NOT NULL AND pixel425 IS NOT NULL AND pixel426 IS NOT NULL AND pixel427 IS NOT NULL AND pixel428 IS NOT NULL AND pixel429 IS NOT NULL AND pixel430 IS NOT NULL AND pixel431 IS NOT NULL AND pixel432 IS NOT NULL AND pixel433 IS NOT NULL AND pixel434 IS NOT NULL AND pixel435 IS NOT NULL AND pixel436 IS NOT NULL AND pixel437 IS NOT NULL AND pixel438 IS NOT NULL AND pixel439 IS NOT NULL AND pixel440 IS NOT NULL AND pixel441 IS NOT NULL AND pixel442 IS NOT NULL AND pixel443 IS NOT NULL AND pixel444 IS NOT NULL AND pixel445 IS NOT NULL AND pixel446 IS NOT NULL AND pixel447 IS NOT NULL AND pixel448 IS NOT NULL AND pixel449 IS NOT NULL AND pixel450 IS NOT NULL AND pixel451 IS NOT NULL AND pixel452 IS NOT NULL AND pixel453 IS NOT NULL AND pixel454 IS NOT NULL AND pixel455 IS NOT NULL AND pixel456 IS NOT NULL AND pixel457 IS NOT NULL AND pixel458 IS NOT NULL AND pixel459 IS NOT NULL AND pixel460 IS NOT NULL AND pixel461 IS NOT NULL AND pixel462 IS NOT NULL AND pixel463 IS NOT NULL AND pixel464 IS NOT NULL AND pixel465 IS NOT NULL AND pixel466 IS NOT NULL AND pixel467 IS NOT NULL AND pixel468 IS NOT NULL AND pixel469 IS NOT NULL AND pixel470 IS NOT NULL AND pixel471 IS NOT NULL AND pixel472 IS NOT NULL AND pixel473 IS NOT NULL AND pixel474 IS NOT NULL AND pixel475 IS NOT NULL AND pixel476 IS NOT NULL AND pixel477 IS NOT NULL AND pixel478 IS NOT NULL AND pixel479 IS NOT NULL AND pixel480 IS NOT NULL AND pixel481 IS NOT NULL AND pixel482 IS NOT NULL AND pixel483 IS NOT NULL AND pixel484 IS NOT NULL AND pixel485 IS NOT NULL AND pixel486 IS NOT NULL AND pixel487 IS NOT NULL AND pixel488 IS NOT NULL AND pixel489 IS NOT NULL AND pixel490 IS NOT NULL AND pixel491 IS NOT NULL AND pixel492 IS NOT NULL AND pixel493 IS NOT NULL AND pixel494 IS NOT NULL AND pixel495 IS NOT NULL AND pixel496 IS NOT NULL AND pixel497 IS NOT NULL AND pixel498 IS NOT NULL AND pixel499 IS NOT NULL AND pixel500 IS NOT NULL AND pixel501 IS NOT NULL AND pixel502 IS NOT NULL AND pixel503 IS NOT NULL AND pixel504 IS NOT NULL AND pixel505 IS NOT NULL AND pixel506 IS NOT NULL AND pixel507 IS NOT NULL AND pixel508 IS NOT NULL AND pixel509 IS NOT NULL AND pixel510 IS NOT NULL AND pixel511 IS NOT NULL AND pixel512 IS NOT NULL AND pixel513 IS NOT NULL AND pixel514 IS NOT NULL AND pixel515 IS NOT NULL AND pixel516 IS NOT NULL AND pixel517 IS NOT NULL AND pixel518 IS NOT NULL AND pixel519 IS NOT NULL AND pixel520 IS NOT NULL AND pixel521 IS NOT NULL AND pixel522 IS NOT NULL AND pixel523 IS NOT NULL AND pixel524 IS NOT NULL AND pixel525 IS NOT NULL AND pixel526 IS NOT NULL AND pixel527 IS NOT NULL AND pixel528 IS NOT NULL AND pixel529 IS NOT NULL AND pixel530 IS NOT NULL AND pixel531 IS NOT NULL AND pixel532 IS NOT NULL AND pixel533 IS NOT NULL AND pixel534 IS NOT NULL AND pixel535 IS NOT NULL AND pixel536 IS NOT NULL AND pixel537 IS NOT NULL AND pixel538 IS NOT NULL AND pixel539 IS NOT NULL AND pixel540 IS NOT NULL AND pixel541 IS NOT NULL AND pixel542 IS NOT NULL AND pixel543 IS NOT NULL AND pixel544 IS NOT NULL AND pixel545 IS NOT NULL AND pixel546 IS NOT NULL AND pixel547 IS NOT NULL AND pixel548 IS NOT NULL AND pixel549 IS NOT NULL AND pixel550 IS NOT NULL AND pixel551 IS NOT NULL AND pixel552 IS NOT NULL AND pixel553 IS NOT NULL AND pixel554 IS NOT NULL AND pixel555 IS NOT NULL AND pixel556 IS NOT NULL AND pixel557 IS NOT NULL AND pixel558 IS NOT NULL AND pixel559 IS NOT NULL AND pixel560 IS NOT NULL AND pixel561 IS NOT NULL AND pixel562 IS NOT NULL AND pixel563 IS NOT NULL AND pixel564 IS NOT NULL AND pixel565 IS NOT NULL AND pixel566 IS NOT NULL AND pixel567 IS NOT NULL AND pixel568 IS NOT NULL AND pixel569 IS NOT NULL AND pixel570 IS NOT NULL AND pixel571 IS NOT NULL AND pixel572 IS NOT NULL AND pixel573 IS NOT NULL AND pixel574 IS NOT NULL AND pixel575 IS NOT NULL AND pixel576 IS NOT NULL AND pixel577 IS NOT NULL AND pixel578 IS NOT NULL AND pixel579 IS NOT NULL AND pixel580 IS NOT NULL AND pixel581 IS NOT NULL AND pixel582 IS NOT NULL AND pixel583 IS NOT NULL AND pixel584 IS NOT NULL AND pixel585 IS NOT NULL AND pixel586 IS NOT NULL AND pixel587 IS NOT NULL AND pixel588 IS NOT NULL AND pixel589 IS NOT NULL AND pixel590 IS NOT NULL AND pixel591 IS NOT NULL AND pixel592 IS NOT NULL AND pixel593 IS NOT NULL AND pixel594 IS NOT NULL AND pixel595 IS NOT NULL AND pixel596 IS NOT NULL AND pixel597 IS NOT NULL AND pixel598 IS NOT NULL AND pixel599 IS NOT NULL AND pixel600 IS NOT NULL AND pixel601 IS NOT NULL AND pixel602 IS NOT NULL AND pixel603 IS NOT NULL AND pixel604 IS NOT NULL AND pixel605 IS NOT NULL AND pixel606 IS NOT NULL AND pixel607 IS NOT NULL AND pixel608 IS NOT NULL AND pixel609 IS NOT NULL AND pixel610 IS NOT NULL AND pixel611 IS NOT NULL AND pixel612 IS NOT NULL AND pixel613 IS NOT NULL AND pixel614 IS NOT NULL AND pixel615 IS NOT NULL AND pixel616 IS NOT NULL AND pixel617 IS NOT NULL AND pixel618 IS NOT NULL AND pixel619 IS NOT NULL AND pixel620 IS NOT NULL AND pixel621 IS NOT NULL AND pixel622 IS NOT NULL AND pixel623 IS NOT NULL AND pixel624 IS NOT NULL AND pixel625 IS NOT NULL AND pixel626 IS NOT NULL AND pixel627 IS NOT NULL AND pixel628 IS NOT NULL AND pixel629 IS NOT NULL AND pixel630 IS NOT NULL AND pixel631 IS NOT NULL AND pixel632 IS NOT NULL AND pixel633 IS NOT NULL AND pixel634 IS NOT NULL AND pixel635 IS NOT NULL AND pixel636 IS NOT NULL AND pixel637 IS NOT NULL AND pixel638 IS NOT NULL AND pixel639 IS NOT NULL AND pixel640 IS NOT NULL AND pixel641 IS NOT NULL AND pixel642 IS NOT NULL AND pixel643 IS NOT NULL AND pixel644 IS NOT NULL AND pixel645 IS NOT NULL AND pixel646 IS NOT NULL AND pixel647 IS NOT NULL AND pixel648 IS NOT NULL AND pixel649 IS NOT NULL AND pixel650 IS NOT NULL AND pixel651 IS NOT NULL AND pixel652 IS NOT NULL AND pixel653 IS NOT NULL AND pixel654 IS NOT NULL AND pixel655 IS NOT NULL AND pixel656 IS NOT NULL AND pixel657 IS NOT NULL AND pixel658 IS NOT NULL AND pixel659 IS NOT NULL AND pixel660 IS NOT NULL AND pixel661 IS NOT NULL AND pixel662 IS NOT NULL AND pixel663 IS NOT NULL AND pixel664 IS NOT NULL AND pixel665 IS NOT NULL AND pixel666 IS NOT NULL AND pixel667 IS NOT NULL AND pixel668 IS NOT NULL AND pixel669 IS NOT NULL AND pixel670 IS NOT NULL AND pixel671 IS NOT NULL AND pixel672 IS NOT NULL AND pixel673 IS NOT NULL AND pixel674 IS NOT NULL AND pixel675 IS NOT NULL AND pixel676 IS NOT NULL AND pixel677 IS NOT NULL AND pixel678 IS NOT NULL AND pixel679 IS NOT NULL AND pixel680 IS NOT NULL AND pixel681 IS NOT NULL AND pixel682 IS NOT NULL AND pixel683 IS NOT NULL AND pixel684 IS NOT NULL AND pixel685 IS NOT NULL AND pixel686 IS NOT NULL AND pixel687 IS NOT NULL AND pixel688 IS NOT NULL AND pixel689 IS NOT NULL AND pixel690 IS NOT NULL AND pixel691 IS NOT NULL AND pixel692 IS NOT NULL AND pixel693 IS NOT NULL AND pixel694 IS NOT NULL AND pixel695 IS NOT NULL AND pixel696 IS NOT NULL AND pixel697 IS NOT NULL AND pixel698 IS NOT NULL AND pixel699 IS NOT NULL AND pixel700 IS NOT NULL AND pixel701 IS NOT NULL AND pixel702 IS NOT NULL AND pixel703 IS NOT NULL AND pixel704 IS NOT NULL AND pixel705 IS NOT NULL AND pixel706 IS NOT NULL AND pixel707 IS NOT NULL AND pixel708 IS NOT NULL AND pixel709 IS NOT NULL AND pixel710 IS NOT NULL AND pixel711 IS NOT NULL AND pixel712 IS NOT NULL AND pixel713 IS NOT NULL AND pixel714 IS NOT NULL AND pixel715 IS NOT NULL AND pixel716 IS NOT NULL AND pixel717 IS NOT NULL AND pixel718 IS NOT NULL AND pixel719 IS NOT NULL AND pixel720 IS NOT NULL AND pixel721 IS NOT NULL AND pixel722 IS NOT NULL AND pixel723 IS NOT NULL AND pixel724 IS NOT NULL AND pixel725 IS NOT NULL AND pixel726 IS NOT NULL AND pixel727 IS NOT NULL AND pixel728 IS NOT NULL AND pixel729 IS NOT NULL AND pixel730 IS NOT NULL AND pixel731 IS NOT NULL AND pixel732 IS NOT NULL AND pixel733 IS NOT NULL AND pixel734 IS NOT NULL AND pixel735 IS NOT NULL AND pixel736 IS NOT NULL AND pixel737 IS NOT NULL AND pixel738 IS NOT NULL AND pixel739 IS NOT NULL AND pixel740 IS NOT NULL AND pixel741 IS NOT NULL AND pixel742 IS NOT NULL AND pixel743 IS NOT NULL AND pixel744 IS NOT NULL AND pixel745 IS NOT NULL AND pixel746 IS NOT NULL AND pixel747 IS NOT NULL AND pixel748 IS NOT NULL AND pixel749 IS NOT NULL AND pixel750 IS NOT NULL AND pixel751 IS NOT NULL AND pixel752 IS NOT NULL AND pixel753 IS NOT NULL AND pixel754 IS NOT NULL AND pixel755 IS NOT NULL AND pixel756 IS NOT NULL AND pixel757 IS NOT NULL AND pixel758 IS NOT NULL AND pixel759 IS NOT NULL AND pixel760 IS NOT NULL AND pixel761 IS NOT NULL AND pixel762 IS NOT NULL AND pixel763 IS NOT NULL AND pixel764 IS NOT NULL AND pixel765 IS NOT NULL AND pixel766 IS NOT NULL AND pixel767 IS NOT NULL AND pixel768 IS NOT NULL AND pixel769 IS NOT NULL AND pixel770 IS NOT NULL AND pixel771 IS NOT NULL AND pixel772 IS NOT NULL AND pixel773 IS NOT NULL AND pixel774 IS NOT NULL AND pixel775 IS NOT NULL AND pixel776 IS NOT NULL AND pixel777 IS NOT NULL AND pixel778 IS NOT NULL AND pixel779 IS NOT NULL AND pixel780 IS NOT NULL AND pixel781 IS NOT NULL AND pixel782 IS NOT NULL AND pixel783 IS NOT NULL
