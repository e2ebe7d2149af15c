SELECT row_id, program, replace(program, 'Beta V2', 'Beta2') AS matching_program FROM network_feed
