SELECT * EXCLUDE (with_holds, id, held) FROM case_records WHERE NOT with_holds
