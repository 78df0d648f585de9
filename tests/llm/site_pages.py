"""Pages written by hand in common layouts, with their main text.  All are made up for the tests."""

SITE_PAGES = {
    "wiki": (
        """<html><body><div id="content" class="mw-body" role="main"><h1 id="firstHeading">River otter</h1><div id="bodyContent">
        <table class="infobox"><tr><th>Family</th><td>Mustelidae</td></tr><tr><th>Weight</th><td>5 to 14 kg</td></tr></table>
        <p>The river otter is a mammal that lives near water in much of the north.</p><p>It eats fish, frogs and crabs, and it hunts at night.</p>
        <div id="toc" class="toc"><h2>Contents</h2><ul><li><a href="#1">1 Habitat</a></li><li><a href="#2">2 Diet</a></li></ul></div>
        <h2>Habitat</h2><p>Otters dig their dens in the banks of rivers and lakes.</p></div></div>
        <div id="catlinks">Categories: <a href="/c">Mammals</a> | <a href="/d">Rivers</a></div>
        <div id="footer">Text is available under a free license.</div></body></html>""",
        "River otter The river otter is a mammal that lives near water in much of the north. It eats fish, frogs and crabs, "
        "and it hunts at night. Habitat Otters dig their dens in the banks of rivers and lakes.",
    ),
    "table": (
        """<body><table><tr><td colspan=2><a href=/>Home</a> | <a href=/shop>Shop</a></td></tr><tr><td width=150><a href=a>Boats</a><br><a href=b>Sails</a><br>
        <a href=c>Ropes</a></td><td><h1>How to tie a bowline</h1><p>Make a small loop near the end of the rope.</p>
        <p>Pass the end through the loop, around the rope and back again.</p></td></tr></table></body>""",
        "How to tie a bowline Make a small loop near the end of the rope. Pass the end through the loop, around the rope and back again.",
    ),
    "blog": (
        """<body><div id="header"><h1><a href="/">Ann's kitchen</a></h1></div><div class="post"><h2>Bread without kneading</h2><div class="entry">
        <p>Mix flour, water, salt and very little yeast in the evening.</p><p>Bake it the next day in a hot pot with a lid.</p></div></div>
        <h3>2 comments</h3><ol class="commentlist"><li><cite>Bo</cite> says:<p>Mine came out flat, what did I do wrong?</p></li>
        <li><cite>Cy</cite> says:<p>Great recipe, thank you so much.</p></li></ol>
        <div id="sidebar"><h2>Archives</h2><ul><li><a href=1>May</a></li><li><a href=2>June</a></li></ul></div></body>""",
        "Bread without kneading Mix flour, water, salt and very little yeast in the evening. Bake it the next day in a hot pot with a lid.",
    ),
    "forum": (
        """<body><div class="breadcrumbs"><a href=/>Board</a> &raquo; <a href=/b>Bicycles</a></div><h1>Chain keeps slipping on hills</h1>
        <div class="author"><a href=/u/1>rider7</a><br>Posts: 12<br>Joined: 2015</div><div class="message"><p>My chain slips whenever I ride up a steep hill.</p></div>
        <div class="author"><a href=/u/2>wrench</a><br>Posts: 4100<br>Joined: 2009</div><div class="message"><p>Measure the chain first, it is most likely worn.</p></div>
        <div class="pagination"><a href=2>2</a> <a href=3>3</a></div></body>""",
        "Chain keeps slipping on hills My chain slips whenever I ride up a steep hill. Measure the chain first, it is most likely worn.",
    ),
    "manual": (
        """<body><div class="sphinxsidebar"><ul><li><a href=a>Install</a></li><li><a href=b>Configure</a></li></ul></div>
        <div class="document" role="main"><h1>Configure the pump</h1><p>Set the pressure before you start the pump for the first time.</p>
        <pre>pump --pressure 3</pre></div><div class="related"><a href=a>Previous</a> <a href=c>Next</a></div></body>""",
        "Configure the pump Set the pressure before you start the pump for the first time. pump --pressure 3",
    ),
    "plain": (
        """<h1>A walk along the coast</h1><p>We left the village early and followed the path above the cliffs.</p>
        <p>By noon the fog had gone and we could see the islands.</p><hr><address>Webmaster</address>""",
        "A walk along the coast We left the village early and followed the path above the cliffs. By noon the fog had gone and we could see the islands.",
    ),
    "news": (
        """<body><header><a href=/>The Daily Sample</a></header><nav><ul><li><a href=/w>World</a></li><li><a href=/s>Sport</a></li></ul></nav>
        <main><article><h1>Bridge opens after two years</h1><p>The new bridge over the river opened on Monday.</p><aside class="related"><h3>Related</h3>
        <ul><li><a href=/x>Why bridges close</a></li></ul></aside><p>About ten thousand people cross it every day.</p></article></main>
        <footer>&copy; 2024 The Daily Sample. All rights reserved.</footer></body>""",
        "Bridge opens after two years The new bridge over the river opened on Monday. About ten thousand people cross it every day.",
    ),
    "recipe": (
        """<body><div class="cookie-notice">We use cookies. <button>Accept all</button></div><div class="main-content"><h1>Tomato soup</h1>
        <ul><li>six ripe tomatoes</li><li>one onion</li></ul><p>Fry the onion, add the tomatoes and cook them for half an hour.</p></div>
        <form class="newsletter"><p>Subscribe to our newsletter</p><input name=mail></form></body>""",
        "Tomato soup six ripe tomatoes one onion Fry the onion, add the tomatoes and cook them for half an hour.",
    ),
    "sections": (
        """<body><section class="hero banner"><a href=/>Sample Labs</a></section><div id="content"><h1>Our new telescope</h1>
        <p>The mirror is four metres wide and weighs less than a car.</p><h2>First light</h2><p>It saw its first star in the autumn of last year.</p></div>
        <div class="share"><a href=f>Share</a> <a href=t>Tweet</a></div><div class="footer">Terms of use</div></body>""",
        "Our new telescope The mirror is four metres wide and weighs less than a car. First light It saw its first star in the autumn of last year.",
    ),
    "advert": (
        """<body><div class="menu"><a href=/>Home</a> <a href=/n>News</a></div><div class="story"><h1>Storm closes the harbour</h1>
        <p>Ships had to wait outside the harbour for most of the night.</p></div><div class="advertisement">Buy now and save half the price on all shoes!</div>
        <div class="comments"><p>I was there, it was awful.</p></div></body>""",
        "Storm closes the harbour Ships had to wait outside the harbour for most of the night.",
    ),
}
