FROM (${broad_field_summary}) WHERE broad_field != 'Other'
