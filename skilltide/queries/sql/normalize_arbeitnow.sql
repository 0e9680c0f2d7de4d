FROM (${union_feeds}) WHERE source = 'arbeitnow'
