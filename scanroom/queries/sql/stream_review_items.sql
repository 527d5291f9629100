SELECT batch_barcode, form_barcode, seq, item_name FROM (${shared/new_items})
