"""Vocabulary of unwanted web pages, by subject.

Every word also counts in its English plural.  The words of one line are forms or
translations of each other and count once.
"""

# Words that block a URL on their own.
STRICT_TERMS = """
porn porno porns pornos pornstar pornography pornografie pornographie pornografia
xxx xvideos xnxx xhamster redtube youporn pornhub
hentai
milf
camgirl camsex camwhore
livesex sexcam sexchat sextube sexshop sextoy sexkontakt
escorts escortgirl escortservice callgirl
bdsm
blowjob handjob gangbang creampie cumshot deepthroat bukkake upskirt
nsfw
rape
bestiality zoophilia
warez
keygen
viagra cialis levitra kamagra sildenafil tadalafil
freebet onlinecasino
""".strip().splitlines()

# Words that also stand in harmless URLs; several different ones block.
SOFT_TERMS = """
sex sexe sexo
sexy sexier sexiest
adult erwachsene adulte adulto
nude nudity nudist naked nackt desnuda desnudo
erotic erotica erotik erotique erotico
fetish fetisch
kinky kink
bondage
dating
hookup
affair
swinger
escort
lingerie dessous
uncensored unzensiert
webcam
stripper striptease stripclub
busty
horny geil
orgy
casino kasino
poker
slot slotmachine spielautomat tragaperras
bet betting bettor wette wetten apuesta pari
bookie bookmaker buchmacher
sportsbook
jackpot
roulette ruleta
blackjack
baccarat
craps
bingo
gambling gamble gambler gluecksspiel
lottery lotto loteria loterie
freespin spins
payday
loan kredit pret prestamo credito
moneymaker
forex
pill pille pilule pastilla
pharmacy pharma pharmacie apotheke farmacia
prescription rezeptfrei
steroid anabolic anabolika
tramadol
xanax
oxycodone
valium diazepam
modafinil
ambien
cannabis weed marijuana
slimming weightloss fatburner
detox
enlargement
potency potenz potencia
replica replik replique
counterfeit
knockoff
crack cracked
serial serialkey
torrent
pirated pirate piraterie
nulled
activator
leaked leak
cheat cheatcode
aimbot
hack hacked
spam spammer
ads adserver adclick
popup popunder
backlink linkbuilding
clickbait
malware spyware adware
phishing
botnet
essay
diploma
fake
airdrop
giveaway
""".strip().splitlines()

# Words that unwanted hosts add to their subject; they count only joined to a soft term.
COMPANION_TERMS = """
free gratis gratuit kostenlos
online
best beste mejor meilleur
top
live
real
vip
royal
lucky
mega
super
king
club
zone
hub
offer angebot
cheap cheaper cheapest billig barato
discount rabatt
win winner winning gewinn
bonus
buy order kaufen comprar acheter
sale
deal
hot hotter hottest
girl
single
teen
chat
meet
instant
fast quick
easy
guaranteed
unlimited
download
cash money geld dinero
farm
track tracker tracking
""".strip().splitlines()


def word_forms(line: str) -> list[str]:
    """The words of a line, each with its English plural."""
    forms = []
    for word in line.split():
        if word.endswith("y") and word[-2:-1] not in "aeiou":
            plural = word[:-1] + "ies"
        else:
            plural = word + ("es" if word.endswith(("s", "x", "ch", "sh")) else "s")
        forms += [word, plural]
    return forms
