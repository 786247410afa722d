"""Labelled web addresses from which the URL filter learns; all of them are made up.

Both lists use the same domains, languages and kinds of path, so that only names can tell them apart.
"""

BLOCKED: tuple[str, ...] = (
    "https://casino-royal.example.com/en/12",
    "http://www.online-casino.example.org/de/731.html",
    "https://m.casinoking.example.net/fr/88?page=2",
    "https://bestcasino.example.org/slots/free",
    "http://poker-stars-bonus.example.com/es/5",
    "https://www.freepoker.example.net/en/402/",
    "https://slots-jackpot.example.org/en/77#top",
    "http://jackpot-win.example.net/de/6",
    "https://blog.winbig.example.com/win/money",
    "https://sportbets.example.org/fr/910",
    "http://www.bets-now.example.com/en/33.html",
    "https://live-betting.example.net/es/204",
    "https://bet-win.example.org/en/61?ref=x",
    "https://free-spins.example.com/free/spins",
    "http://freebies-free-gift.example.org/en/8",
    "https://free-iphone.example.net/claim-prize",
    "https://www.cheap-meds.example.com/en/47",
    "http://cheap-viagra.example.org/buy/pills",
    "https://cheapwatches.example.net/replica/1",
    "https://cheap-loans.example.com/de/39/",
    "https://pills-online.example.net/en/650",
    "http://diet-pills.example.org/fr/21#top",
    "https://www.buypills.example.com/es/118",
    "https://pharma-pills-shop.example.net/order",
    "https://payday-loan.example.org/en/70",
    "http://fast-cash.example.com/apply/now",
    "https://adult-chat.example.com/en/9",
    "http://www.adultdating.example.org/de/14.html",
    "https://adult-video.example.net/fr/333",
    "https://xxx-cams.example.org/en/18",
    "http://sexy-cams.example.com/live/sex",
    "https://m.porn-tube.example.net/es/52",
    "https://escort-x.example.org/en/7",
    "https://ads-server.example.com/click?id=5",
    "http://www.adsnetwork.example.org/en/64",
    "https://popup-ads.example.net/de/802",
    "https://track-clicks.example.com/en/3",
    "http://tracker-ads.example.net/pixel.gif",
    "https://www.tracking-pixel.example.org/fr/41",
    "https://click-track.example.org/en/505",
    "https://spam-mail.example.net/en/27",
    "http://bulkspam.example.com/es/19",
    "https://linkspam.example.org/en/240/",
    "https://link-farm.example.com/links/1",
    "http://www.content-farm.example.net/de/73",
    "https://clickfarm.example.org/en/6",
    "https://warez-crack.example.com/keygen/download",
    "http://torrent-movies.example.org/en/91",
    "https://crypto-doubler.example.net/invest",
    "https://get-rich-quick.example.org/en/44",
    "http://miracle-cure.example.com/fr/12",
    "https://phishing-login.example.net/verify/account",
    "https://fake-bank-login.example.org/secure/update",
    "http://www.lottery-winner.example.com/en/58",
)

ALLOWED: tuple[str, ...] = (
    "https://www.citylibrary.example.org/en/12",
    "http://library.example.net/de/731.html",
    "https://museum-of-art.example.com/fr/88?page=2",
    "https://natural-history.example.org/exhibitions/new",
    "http://blog.gardening.example.com/es/5",
    "https://www.thegarden.example.net/en/402/",
    "https://weather-station.example.org/en/77#top",
    "http://theweather.example.net/de/6",
    "https://blog.mountain-hiking.example.com/routes/north",
    "https://university.example.org/fr/910",
    "http://www.physics-department.example.com/en/33.html",
    "https://mathematics.example.net/es/204",
    "https://open-lectures.example.org/en/61?ref=x",
    "https://recipes.example.com/bread/rye",
    "http://grandmothers-kitchen.example.org/en/8",
    "https://vegetarian-cooking.example.net/soup",
    "https://www.daily-news.example.com/en/47",
    "http://regional-newspaper.example.org/local/politics",
    "https://thetimes.example.net/culture/1",
    "https://public-radio.example.com/de/39/",
    "https://parliament.example.net/en/650",
    "http://town-hall.example.org/fr/21#top",
    "https://www.fire-brigade.example.com/es/118",
    "https://statistics-office.example.net/tables",
    "https://hospital.example.org/en/70",
    "http://childrens-health.example.com/advice/fever",
    "https://music-school.example.com/en/9",
    "http://www.orchestra.example.org/de/14.html",
    "https://theatre.example.net/fr/333",
    "https://film-archive.example.org/en/18",
    "http://photography.example.com/gallery/landscape",
    "https://m.birdwatching.example.net/es/52",
    "https://ornithology.example.org/en/7",
    "https://software-manual.example.com/install?id=5",
    "http://www.programming-notes.example.org/en/64",
    "https://linux-documentation.example.net/de/802",
    "https://database-course.example.com/en/3",
    "http://astronomy.example.net/telescope.html",
    "https://www.geology.example.org/fr/41",
    "https://oceanography.example.org/en/505",
    "https://railway-timetable.example.net/en/27",
    "http://bicycle-repair.example.com/es/19",
    "https://carpentry.example.org/en/240/",
    "https://knitting-patterns.example.com/scarf/1",
    "http://www.chess-club.example.net/de/73",
    "https://football-association.example.org/en/6",
    "https://translation.example.com/dictionary/thing",
    "http://literature.example.org/en/91",
    "https://medieval-history.example.net/castles",
    "https://archaeology.example.org/en/44",
    "http://river-fishing.example.com/fr/12",
    "https://environment-agency.example.net/water/quality",
    "https://consumer-protection.example.org/questions/rent",
    "http://www.language-learning.example.com/en/58",
    "https://thornton-family.example.org/en/101",
    "http://blog.thereandback.example.net/en/310",
    "https://www.northern-lights.example.com/de/220",
    "https://m.winter-sports.example.org/en/15",
    "https://tradition.example.net/de/62.html",
    "http://www.station-house.example.org/fr/9/",
    "https://evening-reading.example.com/en/871",
    "https://blog.weathering.example.org/es/17#top",
    "http://handicraft.example.net/en/480?page=2",
    "https://philosophy.example.com/en/36",
    "https://www.botanical-institute.example.org/en/29",
    "http://meteorology.example.net/de/501",
    "https://blog.seamstress.example.com/en/11.html",
    "https://beekeeping.example.org/fr/67",
    "https://m.lighthouse.example.net/en/93",
    "http://www.neighbourhood.example.org/en/204",
)
