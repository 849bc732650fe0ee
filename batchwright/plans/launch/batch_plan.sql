SELECT country, batch_name, current_batch, held, batch FROM case_batches WHERE with_holds
