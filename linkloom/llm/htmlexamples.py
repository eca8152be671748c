"""Made-up pages that train the article classifier. Blocks of the article start with a plus sign."""

LABELLED_PAGES = (
    # News page with semantic elements, a notice inside the article and reader comments below it.
    """<body><header><a href="/">Daily Pier</a></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Sport</a>
    </li></ul></nav><div class="cookie-notice">We use cookies on this site. <a href="/c">More</a></div>
    <article><h1>+ Harbour opens again</h1><p>+ The harbour opened again on Monday after a long winter of repairs to its
    outer wall.</p><div class="ad">Buy two coats and get a third one free this week only at the market hall.</div>
    <p>+ Boats came in.</p><p>+ Fishers said they had waited for months, and <a href="/x">some</a> had moved their boats to
    other towns along the coast.</p><aside>Sign up for our letter and never miss a story again, with
    the best pictures of the week, the tide table for the whole coast and a riddle for the children that takes more than
    one evening to solve.</aside></article>
    <section class="comments"><h2>Comments</h2><p>I was there and it was a wonderful day for the whole family, thank you for
    writing about it.</p><p>Nice.</p></section><footer>Copyright Daily Pier, all rights reserved</footer></body>""",
    # Blog without semantic elements.
    """<body><div id="header"><h2>Green notes</h2></div><div class="menu"><a href="/1">Start</a> <a href="/2">About</a></div>
    <div class="post-content"><h2>+ Beans in May</h2><p>+ Sow beans once the nights are mild and the soil no longer feels
    cold to the hand.</p><ul><li>+ one seed per hole</li><li>+ water well</li></ul><p>+ Done.</p></div>
    <div class="sidebar"><h3>Popular</h3><p>Ten plants that grow in the shade of a north wall and need almost no water at
    all.</p><a href="/p">Tomatoes</a></div><div id="footer">Written by hand</div></body>""",
    # No hint in any name: long text with few links is the article, lists of links are not.
    """<body><div><a href="/1">News</a> <a href="/2">Shop</a> <a href="/3">Help</a></div><div><p>+ The old mill stands on the
    east bank of the river, where the road from the village bends towards the hills and the forest begins.</p>
    <p>+ It was built of grey stone by two brothers, who ran it for forty years until the river changed its course one
    spring.</p><p>+ Today it is a school for masons, and visitors can see the wheel on the first Sunday of every month
    for free.</p><p>+ In the great flood the water rose to the second floor, and the miller, his dog and nine sacks of flour
    sat on the roof for two nights; a mark on the wall by the door still shows how high it came, and every year on that day
    the school bakes bread from nine kinds of grain and gives it away at the bridge to anyone who comes by before
    noon.</p></div><div><a href="/4">Terms</a></div><div><a href="/5">Contact us</a></div></body>""",
    """<body><table><tr><td><a href="/1">Index</a></td><td><a href="/2">Next page</a></td></tr></table><p>+ A short guide to
    tying three knots that hold in wet rope, with the mistakes that most people make on their first try.</p>
    <p>+ Begin with the bowline, since it can be undone after a heavy load and does not slip when the rope moves around
    in the wind.</p><p><a href="/3">Back to the list of guides</a></p></body>""",
    # Main element with a form, tags, sharing links and related stories.
    """<body><div role="banner">The Lantern</div><main><header><h1>+ A quiet year for owls</h1></header><div class="share">
    <a href="/t">Send</a> <a href="/u">Print</a></div><p>+ Counts of owls fell slightly last year, researchers say, though
    the reasons are still not clear to anyone.</p><table><tr><td>+ Barn owl</td><td>+ 412</td></tr></table>
    <blockquote>+ We need more nights outside.</blockquote><form><p>Leave your address to get the full report by mail once it
    has been printed.</p><button>Send</button></form><div class="tags"><a href="/o">owls</a></div></main><div class="related">
    <h3>Read next</h3><p>Why the storks came back early, and what this means for the frogs in the wet meadows near the
    town.</p></div><footer><p>The Lantern is printed on paper from old newspapers in the north of the town.</p></footer></body>""",
    # Article of short blocks only, as lists and dialogue have, with an advert before it.
    """<body><nav><a href="/1">one</a></nav><div class="ad">A warm bed for little money.</div><article><h1>+ Said at the
    gate</h1><p>+ Who is it?</p><p>+ Me.</p><p>+ <a href="/n">Notes</a></p><p>+ Come in.</p></article><footer>House of
    plays</footer></body>""",
    # Unnamed text outside the article element, of any length.
    """<body><div><p>The Ferry Post has told the news of the islands since the first steamer landed here, and it still
    does so every morning, with a paper edition for the ferries, a letter by mail for those who moved away, and a small
    office at the old quay where readers can bring their own stories, pictures and complaints.</p></div><article><h1>+ New pier</h1><p>+ The council voted for a new pier on the south shore after a debate that
    lasted until midnight.</p><p>+ Work starts soon.</p></article><div><p>Great news, my children will love to jump from it
    when the summer comes at last, and I hope that the council thinks of a ladder this time, because the old one had none
    and we had to swim all the way round to the beach each time, which was no fun in the waves.</p><p>Too dear.</p></div></body>""",
    """<body><div>Free soup with every order.</div><article><h2>+ Letters</h2><p>+ Dear all, the bridge is closed.</p><p>+ Use
    the ford.</p></article><div>Printed on the island</div></body>""",
    # No hint at all: single short lines next to links are not part of the text.
    """<body><p><a href="/1">Map</a></p><p>Last change in March</p><p>+ The path starts behind the church and climbs through
    old pines to a bare ridge, from where one can see both lakes and the sea on clear days.</p><p>+ Take the left fork at
    the hut and follow the white marks down to the road, where the bus stops twice a day in summer.</p><p>All rights
    reserved</p><p><a href="/2">Top</a></p></body>""",
    """<body><div><a href="/1">Recipes</a></div><div>Open all week</div><div>+ Flat bread needs flour, water, salt and a very
    hot stone, and it takes no more than a quarter of an hour from bowl to plate.</div><div>+ Let the dough rest under a
    cloth while the stone heats, then roll it as thin as you can and turn it once.</div><div>Call us</div><div>
    <a href="/2">Imprint</a></div></body>""",
    # No hint: long links lead to other stories, and a short line between long paragraphs belongs to the text.
    """<body><div><a href="/1">Twelve walks for early spring, from the easy loop round the lake to the long way over the
    ridge with its three huts</a></div><div>Weather</div><p>+ We left the hut before dawn, since the snow on the north side
    turns soft as soon as the sun reaches it in the morning.</p><p>+ Then it rained.</p><p>+ By noon the path was a brook,
    and we took turns to carry the youngest of us over the places where it ran deepest and fastest.</p><p>+ Nobody
    spoke.</p><p>+ The keeper of the lower hut had seen us from his window and stood at the door with dry towels and a pot
    of soup for everyone.</p><div><a href="/2">How to dry leather boots overnight without a stove, and why newspaper works
    better than rice or straw</a></div><div><a href="/3">Huts that stay open all winter, with their prices and the names
    of the people who keep them warm</a></div><div>Contact</div></body>""",
    """<body><div>Evening post</div><div><a href="/1">Council to vote on the tram line to the old harbour after more than two
    years of talks behind closed doors</a></div><div>+ The last typewriter shop in town closes at the end of the month, after
    more than ninety years in the same narrow house.</div><div>+ Why now?</div><div>+ The owner says that spare parts have
    become rare, and that her hands are no longer as steady as they were when she began.</div><div>+ She smiles.</div><div>+ The
    machines in the window go to a school, where the children want to print a paper of their own every week.</div><div>
    <a href="/2">Ten old shops that are still open, and what their owners say about the rent and the new bus lane</a></div>
    <div>Prices in euros</div></body>""",
    # Nothing but the text.
    """<body><article><h1>+ Low tide</h1><p>+ At low tide one can walk to the island and back.</p><p>+ Take boots.</p></article></body>""",
    """<body><main><p>+ The ferry is late.</p></main></body>""",
    """<body><p>+ This page has moved, and the old one will be switched off when the last reader has found the way over to the
    new address.</p></body>""",
    # Unnamed short text around an article element.
    """<body><div>Island news</div><div>Today</div><article><p>+ Rain.</p><p>+ The boats stay in the harbour until the wind turns,
    which may take all week.</p><p>+ Bring a book.</p></article><div>Four pages</div><div>Printed at night</div></body>""",
    # Paragraphs of one sentence, with nothing that names them.
    """<body><p>+ The library is closed this week because the heating has failed and the books are cold.</p></body>""",
    """<body><div><a href="/1">Home</a></div><div><p>+ Every year in May the whole street eats at one long table under the lime trees.</p>
    <p>+ Bring a chair.</p><p>+ Those who cannot cook bring bread, and those who cannot bake bring something to drink.</p>
    <p>+ In bad weather we meet in the hall behind the fire station, as we did last year.</p></div><div><a href="/2">Imprint</a>
    </div></body>""",
    """<body><div>Mill street</div><p>+ The bakery at the corner has new owners, who open the shop at six in the morning.</p><p>+ They kept
    the old oven and most of the recipes, though the rolls have become a little smaller.</p><div>Legal notes</div></body>""",
    # Headings and list items inside an article may be links as a whole.
    """<body><nav><a href="/1">Front page</a></nav><article><h1><a href="/2">+ Winter market</a></h1><p>+ The market moves to the
    riverside this year.</p><ul><li><a href="/3">+ Map of the stalls</a></li><li><a href="/4">+ Bus times</a></li><li>+ First
    aid</li></ul></article><div><a href="/5">More</a></div></body>""",
    """<body><div class="nav"><a href="/1">Front page</a></div><main><h2><a href="/2">+ New bells</a></h2><p>+ Both bells ring again.</p>
    <h2><a href="/3">+ Old clock</a></h2><p>+ The clock stays as it is.</p></main><div class="footer">Parish news</div></body>""",
)
