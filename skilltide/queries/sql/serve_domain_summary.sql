FROM (${domain_summary}) WHERE domain != 'other/uncategorized'
