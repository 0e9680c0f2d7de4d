FROM (${union_feeds}) WHERE source = 'remoteok'
