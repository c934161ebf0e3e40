coalesce(if(dataset = 'sold',
    MlsStatus = 'Closed' AND strftime(CloseDate, '%Y%m') = month_label,
    strftime(ListingContractDate, '%Y%m') = month_label), false)
