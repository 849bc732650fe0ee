SELECT * EXCLUDE (with_holds, id) FROM case_records WHERE with_holds
